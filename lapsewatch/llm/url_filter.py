"""Allow or block URLs using an arbitrarily large list of host and path-prefix rules.

A rule such as ``example.org/es/`` matches URLs on that host and its subdomains whose path starts
with ``/es/``. Rules are matched with a join rather than evaluated one by one. Each URL is expanded
into its candidate host-suffix and path-prefix expressions, these are joined to the rules on the
first four bytes of their SHA-256, and each match is verified against the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.rows import join_lookup
from lapsewatch.operators.skew import semi_join_if_broadcastable, skew_join
from lapsewatch.scratch import scratch_table

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4

# Limits on a rule's host labels and path length. They bound the number of expressions per URL.
MAX_LABELS = 127
MAX_PATH_CHARS = 2048

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    The host follows the first ``://`` and is ASCII lower-cased; the path excludes the query and
    fragment. If the URL is null or has no ``://``, both are empty and no rule matches.

    ``rules`` has the columns ``rule`` and ``verdict`` (allow or block). Rules that are null, lack
    a host or have any other verdict are ignored. The longest matching rule takes precedence; ties
    go to block, then to the longer host. If no rule matches, ``rule`` is null and ``verdict`` is
    ``default``.

    All rows of ``pages`` are preserved, including duplicates. Existing columns with the same names
    as the new ones are overwritten. Rules are deduplicated, and either input may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = _parse_rules(rules)
    url = F.coalesce("url", F.lit(""))
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    join_key = F.concat("host", "path")
    expressions = parsed_df.select(
        join_key.alias("key"), F.explode(_url_lookup_expressions(rules)).alias("text")
    )

    def build_hash_columns(input_col: str, digest_col: str) -> list[Column]:
        digest = F.unhex(F.sha2(input_col, 256))
        return [
            F.substring(digest, 1, prefix_bytes).alias("prefix"),
            digest.alias(digest_col),
        ]

    rule_hashes = rules.select(*build_hash_columns("rule", "rule_digest"), "precedence")
    url_hashes = expressions.select("key", *build_hash_columns("text", "digest"))
    # Prefilter on hash prefixes, which can be broadcast for far longer lists than the full rules.
    candidates = semi_join_if_broadcastable(url_hashes, rule_hashes.select("prefix"))
    best_matches = (
        skew_join(candidates, rule_hashes, ["prefix"], "inner")
        .filter("digest = rule_digest")
        .groupBy("key")
        .agg(F.max("precedence").alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )
    joined_df = join_lookup(parsed_df, join_key, scratch_table(best_matches))
    return joined_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.substr("rule", F.length(host) + 1)
    valid_rules = rules.filter((host != "") & F.col("verdict").isin(*VERDICTS)).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("chars"),
    )
    precedence = F.struct(F.length("rule").alias("length"), "verdict", "labels", "rule")
    return valid_rules.distinct().withColumn("precedence", precedence)


def _url_lookup_expressions(rules: DataFrame) -> Column:
    """Build a URL's lookup expressions for each (label count, path length) shape in ``rules``."""
    shapes = rules.select(
        F.least("labels", F.lit(MAX_LABELS + 1)),
        F.least("chars", F.lit(MAX_PATH_CHARS + 1)),
    )
    shapes = sorted(map(list, shapes.distinct().collect()))
    if any(
        num_labels > MAX_LABELS or path_length > MAX_PATH_CHARS
        for num_labels, path_length in shapes
    ):
        raise ValueError(
            f"a rule may have {MAX_LABELS} labels and a path of {MAX_PATH_CHARS}"
        )

    def build_expression(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(host_suffix, F.left("path", shape[1]))

    all_shapes = F.from_json(F.lit(str(shapes)), "array<array<int>>")
    candidate_shapes = F.filter(all_shapes, lambda shape: shape[1] <= F.length("path"))
    return F.array_distinct(F.transform(candidate_shapes, build_expression))
