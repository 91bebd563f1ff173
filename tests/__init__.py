"""Library tests. All people, passports, phone numbers and loans are synthetic."""
