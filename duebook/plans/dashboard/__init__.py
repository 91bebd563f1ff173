"""The overdue report and the tables behind the dashboard's chart, cards and debtor lists."""
