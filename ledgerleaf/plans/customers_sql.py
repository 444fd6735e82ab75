"""DuckDB SQL equivalents of the ``customers`` jobs."""

_WHITE_SPACE = r"[\pZ\x09-\x0D\x1C-\x1F\x85]+"


def address_sql(prefix: str, num_lines: int = 3) -> str:
    """Build a SQL expression that concatenates and trims the first ``num_lines`` address lines."""
    concatenated = f"concat_ws(' ', {', '.join(prefix + str(index + 1) for index in range(num_lines))})"
    trimmed = (
        f"regexp_replace({concatenated}, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g')"
    )
    return f"coalesce(nullif({trimmed}, ''), '-')"


CUSTOMER_HEADERS = f"""
SELECT cifno, coalesce(nama_lengkap, '-') AS full_name, {address_sql("alamat_id")} AS address,
       coalesce(strftime(tanggal_lahir, '%Y-%m-%d'), '-') AS birth_date,
       coalesce(jenis_pekerjaan, '-') AS occupation
FROM demography
"""

ACCOUNT_OWNER_HEADERS = f"""
SELECT cifno, acctno, full_name, address, birth_date, occupation
FROM accounts JOIN ({CUSTOMER_HEADERS}) USING (cifno)
"""

STATEMENT_HEADERS = f"""
SELECT job_id, nip, h.cifno, coalesce(full_name, '-') AS full_name,
       coalesce(address, '-') AS address, coalesce(birth_date, '-') AS birth_date,
       coalesce(occupation, '-') AS occupation
FROM requests LEFT JOIN accounts a USING (acctno)
LEFT JOIN ({CUSTOMER_HEADERS}) h ON h.cifno = a.cifno
"""

CUSTOMER_COLUMN_PROFILE = """
WITH cells AS (
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM demography)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(cell.text) AS null_count,
       count(*) FILTER (regexp_full_match(cell.text, '[[:space:]]*')) AS blank_count,
       count(DISTINCT cell.text) AS distinct_count,
       max(length(cell.text)::INT) FILTER (cell.type = 'VARCHAR') AS max_length
FROM cells GROUP BY column_name
"""

CUSTOMER_MASTER_RESOLUTION = """
WITH RECURSIVE parents AS (
    SELECT c.cifno AS node, p.cifno AS parent
    FROM demography c LEFT JOIN demography p ON p.cifno = c.cif_induk AND p.cifno <> c.cifno
), walks AS (
    SELECT node AS cifno, [node] AS path, parent FROM parents
    UNION ALL
    SELECT w.cifno, list_append(w.path, p.node), p.parent
    FROM walks w JOIN parents p ON p.node = w.parent
    WHERE NOT list_contains(w.path, w.parent)
), masters AS (
    SELECT cifno, parent IS NOT NULL AS ends_in_ring,
           if(parent IS NULL, path[-1], list_min(path[list_position(path, parent):]))
               AS master_cifno,
           if(parent IS NULL, len(path) - 1, NULL)::INT AS hops
    FROM walks WHERE parent IS NULL OR list_contains(path, parent)
)
SELECT cifno, master_cifno, hops, ends_in_ring,
       (sum(coalesce(owned, 0)) OVER (PARTITION BY master_cifno))::BIGINT AS master_accounts
FROM masters LEFT JOIN (SELECT cifno, count(*) AS owned FROM accounts GROUP BY ALL) USING (cifno)
"""

DUPLICATE_CUSTOMER_GROUPS = """
WITH RECURSIVE numbers AS (
    SELECT cifno, unnest([1, 2, 3]) AS kind,
           regexp_replace(unnest([id_number, npwp, handphone]), '[^0-9]', '', 'g') AS digits
    FROM demography
), links AS (
    SELECT DISTINCT a.cifno AS here, b.cifno AS there
    FROM numbers a JOIN numbers b USING (kind, digits) WHERE trim(digits, '0') <> ''
), reached AS (
    SELECT cifno, cifno AS other FROM demography
    UNION
    SELECT cifno, there FROM reached JOIN links ON here = other
)
SELECT cifno, min(other) AS group_cifno, count(*) AS group_size FROM reached GROUP BY cifno
"""

# DuckDB computes edit distance on bytes, so first encode each character in a pair as one byte.
_SIMILAR_NAMES_CTE = """
WITH named AS (
    SELECT cifno, tanggal_lahir,
           trim(regexp_replace(upper(nama_lengkap), '[[:space:]]+', ' ', 'g'), ' ') AS name
    FROM demography WHERE length(name) >= 12
), names AS (
    SELECT name, regexp_extract_all(name, '.') AS letters, count(*) AS records
    FROM named GROUP BY name
), compared AS (
    SELECT a.name AS name_a, b.name AS name_b, a.records AS records_a, b.records AS records_b,
           a.letters || b.letters AS alphabet,
           array_to_string([chr(list_position(alphabet, x)) FOR x IN a.letters], '') AS code_a,
           array_to_string([chr(list_position(alphabet, x)) FOR x IN b.letters], '') AS code_b,
           levenshtein(code_a, code_b)::INT AS edit_distance
    FROM names a JOIN names b ON levenshtein(a.name, b.name) <= 8
)"""

SIMILAR_CUSTOMER_NAMES = f"""{_SIMILAR_NAMES_CTE}
SELECT a.cifno AS cifno_a, b.cifno AS cifno_b, edit_distance,
       coalesce(a.tanggal_lahir = b.tanggal_lahir, false) AS same_birth_date
FROM compared JOIN named a ON a.name = name_a JOIN named b ON b.name = name_b
WHERE edit_distance <= 2 AND a.cifno < b.cifno
"""

CUSTOMER_NAME_VARIANTS = f"""{_SIMILAR_NAMES_CTE}
SELECT name_a, name_b, edit_distance, records_a, records_b
FROM compared WHERE edit_distance <= 2 AND name_a < name_b
"""
