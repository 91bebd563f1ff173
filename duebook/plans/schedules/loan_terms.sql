-- Each loan's derived term and flat instalment, beside the recorded ones.
SELECT client_id, loan_name,
    date_diff('month', loan_start_date, loan_end_date)::INT + 1 AS term_months,
    round_even(loan_amount / term_months, 0)::INT AS instalment,
    loan_amount - instalment::BIGINT * term_months AS rounding_gap,
    term_months = payment_numbers AND instalment = paid_amount AS as_recorded
FROM loans
WHERE term_months > 0
