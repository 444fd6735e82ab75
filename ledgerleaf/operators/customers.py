"""Account owner lookups and statement headers.

Accounts are joined to their owners on an exact ``cifno`` match. These are plain many-to-one shuffle
joins that rely on adaptive query execution to split partitions skewed by a hot customer or account.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerleaf.functions.documents import UNKNOWN, join_address
from ledgerleaf.sources.schemas import REQUEST_KEY

# Statement header columns and their display labels.
HEADER_LABELS = {
    "full_name": "NAMA LENGKAP",
    "address": "ALAMAT",
    "birth_date": "TANGGAL LAHIR",
    "occupation": "JENIS PEKERJAAN",
}
HEADER_COLUMNS = list(HEADER_LABELS)


def lookup_customer(demography: DataFrame, cifno: str) -> DataFrame:
    """Return one customer's record. ``cifno`` is unique, so the scan can stop at the first match."""
    return demography.filter(col("cifno") == cifno).limit(1)


def build_customer_headers(demography: DataFrame) -> DataFrame:
    """Return each customer's ``cifno`` and ``HEADER_COLUMNS``, filling null headers with ``-``."""
    address = join_address(col("alamat_id1"), col("alamat_id2"), col("alamat_id3"))
    return demography.select(
        "cifno",
        col("nama_lengkap").alias("full_name"),
        address.alias("address"),
        col("tanggal_lahir").cast("string").alias("birth_date"),
        col("jenis_pekerjaan").alias("occupation"),
    ).fillna(UNKNOWN, HEADER_COLUMNS)


def build_account_headers(accounts: DataFrame, demography: DataFrame) -> DataFrame:
    """Return the owner's ``cifno`` and header for each ``acctno``, dropping unmatched accounts."""
    return accounts.join(build_customer_headers(demography), "cifno")


def attach_header(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join request keys to ``build_account_headers`` output, filling null headers with ``-``."""
    joined = requests.join(headers, "acctno", "left").fillna(UNKNOWN, HEADER_COLUMNS)
    return joined.select(*REQUEST_KEY, "cifno", *HEADER_COLUMNS)
