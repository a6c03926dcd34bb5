"""URL allowlists and blocklists, implemented as sort-merge range joins.

With its labels reversed, a host is a prefix of all its subdomains: ``net.example.`` prefixes ``net.example.www.``.
Each prefix defines a key interval, and any two such intervals are nested or disjoint. URLs and rules are partitioned
into the same key ranges and sorted together, and a scan keeps a stack of the rules whose prefix matches the current key.

The first pass finds the rule hosts that match each URL. The second, over only the matched URLs, finds the longest
matching path for each host. Neither side is broadcast and a task holds only its stack, so the join tolerates skew where
one host has most of the URLs or most of the rules.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagpost.llm.batches import as_bytes
from flagpost.llm.staging import row_hash, materialize, shuffle_partition_count

VERDICTS = ("allow", "block")

# Approximate number of keys sampled per range to choose range boundaries, and the maximum length of a boundary.
SAMPLE_PER_RANGE = 50
BOUNDARY_BYTES = 256

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"

# These bytes never occur in valid UTF-8. The first separates host from path; the second sorts after any prefix extension.
_HOST_END, _PREFIX_END = b"\xfe", b"\xff"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host_column: str) -> Column:
    labels = F.reverse(F.split(host_column, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _path_key(host_column: str) -> Column:
    return F.concat(
        _host_key(host_column), F.lit(_HOST_END), F.col("path").cast("binary")
    )


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each probe's matching prefix labels as ``enclosing``. Expects key order, prefixes first, and null probe labels."""
    prefix_stack, label_stack = [], []
    for batch in batches:
        matched_labels = []
        for key, label in zip(as_bytes(batch["key"]), batch["label"].to_pylist()):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                del prefix_stack[-1], label_stack[-1]
            if label is None:
                matched_labels.append(label_stack.copy())
            else:
                prefix_stack.append(key)
                label_stack.append(label)
        probes = batch.filter(batch["label"].is_null()).drop_columns(["key", "label"])
        yield probes.append_column(
            "enclosing", pa.array(matched_labels, pa.list_(batch["label"].type))
        )


def _overlapping_ranges(df: DataFrame, num_ranges: int, upper_bound: Column) -> Column:
    """Return the ``first`` and ``last`` range overlapping ``[key, upper_bound]``. A hot key spans several ranges."""
    lower_bound = F.substring("key", 1, BOUNDARY_BYTES)
    upper_bound = F.substring(upper_bound, 1, BOUNDARY_BYTES)
    sample_df = df.select(lower_bound).sample(
        min(1.0, num_ranges * SAMPLE_PER_RANGE / max(df.count(), 1)), seed=0
    )
    sample = sorted(sample_df.toArrow()[0].to_pylist())
    boundaries = (
        [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        if sample
        else []
    )

    @F.arrow_udf("first int, last int")
    def find_ranges(lower_bounds: pa.Array, upper_bounds: pa.Array) -> pa.Array:
        first = pa.array(
            [bisect_left(boundaries, key) for key in as_bytes(lower_bounds)], pa.int32()
        )
        last = pa.array(
            [bisect_right(boundaries, key) for key in as_bytes(upper_bounds)],
            pa.int32(),
        )
        return pa.StructArray.from_arrays([first, last], ["first", "last"])

    return find_ranges(lower_bound, upper_bound)


def partition_by_key_range(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Range-partition and sort both inputs. A probe goes to one partition; a prefix is replicated wherever it may match."""
    num_ranges = shuffle_partition_count(probes.sparkSession)
    is_prefix = F.col("label").isNotNull()
    salt = F.xxhash64(row_hash(probes), F.spark_partition_id())
    combined_df = probes.withColumn("lot", salt).unionByName(
        prefixes, allowMissingColumns=True
    )
    upper_bound = F.when(is_prefix, F.concat("key", F.lit(_PREFIX_END))).otherwise(
        F.col("key")
    )
    first = F.col("touched.first")
    last = F.col("touched.last")
    salted_range = F.array(first + F.pmod("lot", last - first + 1).cast("int"))
    return (
        combined_df.withColumn(
            "touched", _overlapping_ranges(combined_df, num_ranges, upper_bound)
        )
        .withColumn(
            "range",
            F.explode(
                F.when(is_prefix, F.sequence(first, last)).otherwise(salted_range)
            ),
        )
        .drop("touched", "lot")
        .repartitionById(num_ranges, F.col("range"))
        .sortWithinPartitions("key", ~is_prefix)
        .drop("range")
    )


def _join_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each probe's ``key`` with ``enclosing``: the labels of matching ``(key, label)`` prefixes, longest last."""
    sorted_df = partition_by_key_range(probes, prefixes)
    return sorted_df.mapInArrow(
        _match_sorted_prefixes,
        sorted_df.withColumn("enclosing", F.array("label")).drop("key", "label").schema,
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one ``verdict`` per ``host`` and ``path``. Block takes precedence because it sorts after allow."""
    host, path = (
        F.make_valid_utf8(F.col(name).cast("string")) for name in ("host", "path")
    )
    return (
        rules.filter(host.isNotNull() & F.col("verdict").isin(*VERDICTS))
        .groupBy(
            _ascii_lower(host).alias("host"), F.coalesce(path, F.lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict``, or nulls, for each ``row`` with host lengths in ``enclosing``."""
    host_matches = urls.withColumn("enclosing", F.explode("enclosing"))
    probes = host_matches.select(
        "row", "id", "host", "path", F.right("host", "enclosing").alias("listed")
    )
    label = F.struct(F.length("path").alias("length"), "verdict").alias("label")
    path_prefixes = rules.select(_path_key("host").alias("key"), label)
    longest_match = F.try_element_at("enclosing", F.lit(-1))
    match_columns = {
        "rule": F.concat("listed", F.left("path", longest_match["length"])),
        "verdict": longest_match["verdict"],
    }
    precedence_window = Window.partitionBy("row").orderBy(
        F.desc(F.length("rule")), F.desc(F.length("listed"))
    )
    return (
        _join_prefixes(probes.withColumn("key", _path_key("listed")), path_prefixes)
        .withColumns(match_columns)
        .repartition(shuffle_partition_count(urls.sparkSession), "row")
        .withColumn("place", F.row_number().over(precedence_window))
        .filter("place = 1")
        .select("id", "host", "path", *match_columns)
    )


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Return each page's id, the ``host`` and ``path`` of its ``url``, the matching ``rule`` and the ``verdict``.

    Each row of ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. It matches URLs on that host or
    any subdomain whose path starts with the rule's path. The longest rule takes precedence, then the longer host, then
    block. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. A URL that
    is null or has no ``://`` has an empty host and path. Duplicate rows and null ids are evaluated like any other row,
    extra columns are ignored, and empty input produces empty output. A rule without a path matches every path; a rule
    with a null host or an unknown verdict is ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls = pages.select(
        F.col(id_column).alias("id"),
        _ascii_lower(F.regexp_extract(url, _AFTER_SCHEME, 1)).alias("host"),
        F.regexp_extract(url, _AFTER_SCHEME, 2).alias("path"),
    ).withColumn("key", _host_key("host"))
    rules = materialize(_deduplicate_rules(rules))
    host_prefixes = (
        rules.select("host")
        .distinct()
        .select(_host_key("host").alias("key"), F.length("host").alias("label"))
    )
    urls = materialize(
        _join_prefixes(urls, host_prefixes).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    unmatched_df = urls.filter(F.size("enclosing") == 0).select("id", "host", "path")
    evaluated_df = _match_longest_rules(urls, rules).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return evaluated_df.fillna(default, ["verdict"]).withColumnRenamed("id", id_column)
