"""DuckDB reference queries for the ``balances`` jobs."""

from ledgerleaf.functions import rules_sql as rule

_DAYS = """(
    SELECT generate_series::DATE AS day
    FROM generate_series(DATE '2023-12-01', DATE '2024-03-31', INTERVAL 1 DAY)
)"""
_IN_PERIOD = "trdate BETWEEN first_day AND last_day"

STATEMENT_TOTALS = f"""
SELECT job_id, nip, {rule.sum_money(rule.SIGNED_AMOUNT, "trdate < first_day")} AS opening_balance,
       count(*) FILTER ({_IN_PERIOD}) AS line_count,
       {rule.sum_money("amt", f"{_IN_PERIOD} AND glsign = 'Db'")} AS debit_total,
       {rule.sum_money("amt", f"{_IN_PERIOD} AND glsign = 'Cr'")} AS credit_total,
       {rule.sum_money(rule.SIGNED_AMOUNT, "trdate <= last_day")} AS closing_balance
FROM {rule.with_period()} LEFT JOIN ledger ON tracct = acctno
WHERE acctno IS NOT NULL AND first_day <= last_day
GROUP BY job_id, nip
"""

STATEMENT_RUNNING_BALANCES = f"""
WITH balances AS (
    SELECT *, {rule.SIGNED_AMOUNT} AS signed_amount,
           sum(signed_amount) OVER (PARTITION BY tracct ORDER BY {rule.POSTING_ORDER}) AS balance
    FROM ledger
)
SELECT job_id, nip, {rule.LINE_NO} AS line_no, signed_amount, balance,
       {rule.format_money("balance")} AS balance_text
FROM {rule.with_period()} JOIN balances ON {rule.REQUEST_JOIN_CONDITION}
"""

ACCOUNT_DAILY_BALANCES = f"""
SELECT tracct, day AS balance_date, count(*) FILTER (posted_on = day) AS posting_count,
       {rule.sum_money(rule.SIGNED_AMOUNT, "posted_on = day")} AS net_amount,
       {rule.sum_money(rule.SIGNED_AMOUNT)} AS balance
FROM (SELECT *, {rule.parse_ordinal_date("trdate")} AS posted_on FROM ledger)
JOIN {_DAYS} ON posted_on <= day
GROUP BY tracct, day
"""

AVERAGE_MONTHLY_BALANCES = f"""
WITH postings AS (
    SELECT *, coalesce({rule.parse_ordinal_date("treffd")}, {rule.parse_ordinal_date("trdate")}) AS value_date
    FROM ledger WHERE value_date IS NOT NULL
), daily AS (
    SELECT tracct, day, {rule.sum_money(rule.SIGNED_AMOUNT, "value_date <= day")} AS balance
    FROM postings, {_DAYS} GROUP BY tracct, day
), monthly AS (
    SELECT tracct, strftime(day, '%Y-%m') AS balance_month, count(*) AS days,
           (sum(balance) * 100)::HUGEINT AS cents, min(balance) AS min_balance,
           max(balance) AS max_balance, (count(*) FILTER (balance < 0))::INT AS negative_days
    FROM daily GROUP BY 1, 2
)
SELECT tracct, balance_month,
       ((sign(cents) * ((2 * abs(cents) + days) // (2 * days)))::DECIMAL(36, 0) * 0.01)
           ::DECIMAL(38, 2) AS average_balance,
       min_balance, max_balance, negative_days
FROM monthly
"""
