"""Customer jobs: statement headers, profiling, master record resolution and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    split,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType

from ledgerleaf.functions.money import total
from ledgerleaf.functions.text import is_blank
from ledgerleaf.operators.customers import (
    build_account_headers,
    attach_header,
    build_customer_headers,
)
from ledgerleaf.operators.graphs import connected_components, find_roots
from ledgerleaf.operators.similarity import find_similar_pairs
from ledgerleaf.operators.skew import SLICE_COL, Slices, skew_join, repartition_scan
from ledgerleaf.session import task_count
from ledgerleaf.sources.schemas import DEMOGRAPHY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize

IDENTIFIERS = ("id_number", "npwp", "handphone")


def customer_headers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each customer's statement header: name, address, birth date and occupation."""
    return build_customer_headers(read_table(spark, tables, "demography"))


def account_owner_headers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the statement header for each account that has an owner."""
    accounts = read_table(spark, tables, "accounts")
    return build_account_headers(accounts, read_table(spark, tables, "demography"))


def statement_headers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the account owner's header for each request, filled with ``-`` for unknown owners."""
    requests = read_table(spark, tables, "requests")
    return attach_header(requests, account_owner_headers(spark, tables))


def customer_column_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile each customer column: null, blank and exact distinct counts, and max string length.

    The table is scanned once and unpivoted to one row per cell. Value counts are partially
    aggregated before the shuffle, so mostly null or constant columns are cheap to profile.
    """
    column_names = DEMOGRAPHY.names
    string_casts = ", ".join(f"cast({name} AS STRING)" for name in column_names)
    customers = repartition_scan(read_table(spark, tables, "demography"))
    unpivoted = customers.selectExpr(
        f"posexplode(array({string_casts})) AS (column_no, value)"
    )
    value_counts = unpivoted.groupBy("column_no", "value").agg(count("*").alias("rows"))
    column_indices = spark.range(len(column_names), numPartitions=1).select(
        col("id").cast("int").alias("column_no")
    )

    value = col("value")
    row_count = col("rows")
    column_no = col("column_no")
    is_string = ~column_no.isin(
        [
            index
            for index, field in enumerate(DEMOGRAPHY)
            if field.dataType != StringType()
        ]
    )
    return (
        value_counts.unionByName(column_indices, allowMissingColumns=True)
        .groupBy(column_no)
        .agg(
            split(lit(" ".join(column_names)), " ")[column_no].alias("column_name"),
            total(row_count).alias("row_count"),
            total(when(value.isNull(), row_count)).alias("null_count"),
            total(when(value.isNotNull() & is_blank(value), row_count)).alias(
                "blank_count"
            ),
            count(value).alias("distinct_count"),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
        .drop("column_no")
    )


def customer_master_resolution(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resolve each customer's surviving master record by following ``cif_induk`` to any depth.

    Self-references and links to unknown customers are ignored. Records whose links lead to a cycle
    get the cycle's smallest ``cifno`` as master. ``master_accounts`` counts the accounts of all
    records with the same master.
    """
    customers = read_table(spark, tables, "demography")
    edges = customers.select(
        col("cifno").alias("node"), col("cif_induk").alias("parent")
    )
    valid_parents = customers.select(col("cifno").alias("parent"))
    roots = find_roots(
        edges.filter(col("node") != col("parent")).join(
            valid_parents, "parent", "left_semi"
        )
    )
    masters = customers.join(roots, col("cifno") == col("node"), "left").select(
        "cifno",
        coalesce("root", "cifno").alias("master_cifno"),
        when(col("node").isNull(), 0).otherwise(col("hops").cast("int")).alias("hops"),
    )
    # Materialize first so the join below can split skewed partitions if a master has many records.
    account_counts = materialize(
        masters.join(read_table(spark, tables, "accounts"), "cifno")
        .groupBy("master_cifno")
        .agg(count("*").alias("master_accounts"))
    )
    return masters.join(account_counts, "master_cifno", "left").select(
        "cifno",
        "master_cifno",
        "hops",
        col("hops").isNull().alias("ends_in_ring"),
        coalesce("master_accounts", lit(0)).alias("master_accounts"),
    )


def duplicate_customer_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group customers into connected components by shared identity, tax or phone numbers.

    Identifiers are compared on digits only, and all-zero placeholders are ignored. Each customer is
    linked only to the smallest ``cifno`` per identifier, so common values avoid a pairwise join.
    """
    customers = read_table(spark, tables, "demography")
    normalized_ids = array(
        *(regexp_replace(name, "[^0-9]", "") for name in IDENTIFIERS)
    )
    identifiers = customers.select(
        "cifno", posexplode(normalized_ids).alias("kind", "digits")
    ).filter(col("digits").rlike("[1-9]"))
    shared_ids = materialize(
        identifiers.groupBy("kind", "digits")
        .agg(F.min("cifno").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = (
        identifiers.join(shared_ids, ["kind", "digits"])
        .select("cifno", "first_holder")
        .toDF("a", "b")
    )
    components = materialize(connected_components(edges).toDF("cifno", "group_cifno"))
    group_sizes = materialize(
        components.groupBy("group_cifno").agg((count("*") + 1).alias("group_size"))
    )
    return (
        customers.select("cifno")
        .join(components, "cifno", "left")
        .withColumn("group_cifno", coalesce("group_cifno", "cifno"))
        .join(group_sizes, "group_cifno", "left")
        .select(
            "cifno", "group_cifno", coalesce("group_size", lit(1)).alias("group_size")
        )
    )


def _read_normalized_names(
    spark: SparkSession, tables: Tables, min_length: int
) -> DataFrame:
    """Read customers with their name as ``text``, uppercased and with whitespace collapsed."""
    normalized_name = trim(regexp_replace(upper("nama_lengkap"), r"\s+", " "))
    customers = read_table(spark, tables, "demography").select(
        normalized_name.alias("text"), "cifno", "tanggal_lahir"
    )
    return customers.filter(length("text") >= min_length)


def similar_customer_names(
    spark: SparkSession, tables: Tables, min_length: int = 12
) -> DataFrame:
    """Find merge candidates: all customer pairs whose names are within an edit distance of two.

    Fuzzy matching runs on distinct names, which are expanded to customer pairs only for the output.
    The output grows quadratically with the number of customers sharing a name.
    ``customer_name_variants`` reports the same matches with one row per pair of spellings.
    """
    customers = materialize(_read_normalized_names(spark, tables, min_length))
    name_counts = customers.groupBy("text").agg(count("*").alias("records"))
    exact_matches = name_counts.filter(col("records") > 1).select(
        "text", "text", lit(0)
    )
    name_pairs = materialize(
        find_similar_pairs(name_counts.select("text")).union(exact_matches)
    )

    left = customers.toDF("text_a", "one", "one_birth_date")
    right = customers.toDF("text_b", "other", "other_birth_date")
    # Duplicate names fan out into many pairs, so don't let input size determine the task count.
    slices = Slices.fit(right, ["text_b"], ["other"], row_cost=100)
    repartitioned = slices.assign(right).repartition(
        task_count(spark), "text_b", SLICE_COL
    )
    pairs = skew_join(
        repartitioned, name_pairs.join(left, "text_a").hint("merge"), slices
    )
    same_birth_date = coalesce(
        col("one_birth_date") == col("other_birth_date"), lit(False)
    )
    return pairs.filter(
        (col("edit_distance") > 0) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("cifno_a"),
        greatest("one", "other").alias("cifno_b"),
        "edit_distance",
        same_birth_date.alias("same_birth_date"),
    )


def customer_name_variants(
    spark: SparkSession, tables: Tables, min_length: int = 12
) -> DataFrame:
    """Find pairs of distinct names within an edit distance of two, with record counts for each."""
    name_counts = materialize(
        _read_normalized_names(spark, tables, min_length)
        .groupBy("text")
        .agg(count("*").alias("records"))
    )
    return (
        find_similar_pairs(name_counts.select("text"))
        .toDF("name_a", "name_b", "edit_distance")
        .join(name_counts.toDF("name_a", "records_a"), "name_a")
        .join(name_counts.toDF("name_b", "records_b"), "name_b")
        .select("name_a", "name_b", "edit_distance", "records_a", "records_b")
    )
