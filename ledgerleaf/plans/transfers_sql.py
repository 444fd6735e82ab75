"""DuckDB SQL equivalent of ``transfers.exposed_funds_trace``."""

from ledgerleaf.functions import rules_sql as rule

EXPOSED_FUNDS_TRACE = f"""
WITH RECURSIVE transfers AS (
    SELECT tracct AS payer, {rule.INTERNAL_ACCOUNT} AS payee, trdate, trtime FROM ledger
    WHERE glsign = 'Db' AND amt >= 1000000 AND payee IS NOT NULL
      AND {rule.parse_ordinal_date("trdate")} IS NOT NULL
), sources AS (
    SELECT acctno FROM accounts JOIN demography USING (cifno) WHERE pep = 'Y'
), arrivals AS (
    SELECT payee, trdate, trtime FROM transfers WHERE payer IN (FROM sources)
    UNION
    SELECT t.payee, t.trdate, t.trtime FROM arrivals a JOIN transfers t ON t.payer = a.payee
    WHERE (t.trdate, t.trtime) > (a.trdate, a.trtime)
)
SELECT payee AS acctno, trdate AS reached_trdate, trtime AS reached_trtime
FROM arrivals WHERE payee NOT IN (FROM sources)
QUALIFY row_number() OVER (PARTITION BY payee ORDER BY trdate, trtime) = 1
"""
