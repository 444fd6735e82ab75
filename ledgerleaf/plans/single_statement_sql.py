"""DuckDB SQL equivalents of the ``single_statement`` jobs."""

from ledgerleaf.functions import rules_sql as rule
from ledgerleaf.plans.customers_sql import CUSTOMER_HEADERS


def _collection_lines(first_day: int, last_day: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {rule.POSTING_ORDER}) AS line_no, {rule.DISPLAY_COLUMNS}
FROM ledger WHERE tracct = 799000000000017 AND trdate BETWEEN {first_day} AND {last_day}
"""


ACCOUNT_STATEMENT = _collection_lines(2023349, 2024060)

ACCOUNT_STATEMENT_DOCUMENT = f"""
SELECT {rule.PAGE_NO} AS page_no, line_no, {rule.DISPLAY_NAMES}, '9000417' AS stamp,
       if(line_no = 1, coalesce(full_name, '-'), NULL) AS full_name,
       if(line_no = 1, coalesce(address, '-'), NULL) AS address,
       if(line_no = 1, coalesce(birth_date, '-'), NULL) AS birth_date,
       if(line_no = 1, coalesce(occupation, '-'), NULL) AS occupation,
       if(line_no = count(*) OVER (), 'Generated: 2024-04-01 00:00:00', NULL) AS footer
FROM ({_collection_lines(2023335, 2024091)})
LEFT JOIN accounts ON acctno = account_no
LEFT JOIN ({CUSTOMER_HEADERS}) USING (cifno)
"""
