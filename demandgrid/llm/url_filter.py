"""Allow or block URLs using an arbitrarily large table of host and path rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.frames import ascii_lower, nest_input, unnest_input, sanitize_text
from demandgrid.operators.skew import lookup_join
from demandgrid.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def _parts(text: Column | str, separator: str, count: Column) -> Column:
    """Return the first ``count`` delimited segments, or the last ones if ``count`` is negative."""
    return F.call_function("substring_index", text, F.lit(separator), count)


def _host_label_count() -> Column:
    return F.regexp_count("host", F.lit(r"\.")) + 1


def _path_depth() -> Column:
    return F.regexp_count("path", F.lit("/"))


def _expression_digest(host: Column, depth: Column) -> Column:
    """Return the SHA-256 digest of the host plus the path through its first ``depth`` slashes."""
    path_prefix = F.when(
        depth > 0, F.concat(_parts("path", "/", depth), F.lit("/"))
    ).otherwise("")
    return F.unhex(F.sha2(F.concat(host, path_prefix), 256))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Index each valid rule by the digest of its host and the directory part of its path."""
    valid_rules = rules.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    full_digest = _expression_digest(F.col("host"), _path_depth())
    return valid_rules.distinct().select(
        F.substring(full_digest, 1, prefix_bytes).alias("prefix"),
        full_digest.alias("rule_digest"),
        F.concat("host", "path").alias("rule"),
        F.col("path").alias("rule_path"),
        "verdict",
        _host_label_count().alias("rule_labels"),
        _path_depth().alias("rule_depth"),
    )


def _find_best_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` per matched ``host`` and ``path``."""
    rule_index = materialize(_build_rule_index(rules, prefix_bytes))
    max_labels, max_depth = rule_index.agg(
        F.max("rule_labels"), F.max("rule_depth")
    ).first()
    label_counts = F.sequence(
        F.lit(1), F.least(_host_label_count(), F.lit(max_labels or 1))
    )
    depths = F.sequence(F.lit(0), F.least(_path_depth(), F.lit(max_depth or 0)))
    host_suffix = _parts("host", ".", -F.col("labels"))
    expressions = (
        urls.withColumn("labels", F.explode(label_counts))
        .withColumn("depth", F.explode(depths))
        .withColumn("digest", _expression_digest(host_suffix, F.col("depth")))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )
    is_match = (F.col("digest") == F.col("rule_digest")) & F.startswith(
        "path", "rule_path"
    )
    is_block = F.col("verdict") == BLOCK
    precedence = F.struct(F.length("rule"), is_block, "rule_labels", "rule", "verdict")
    return (
        lookup_join(expressions, rule_index, ["prefix"], "inner")
        .filter(is_match)
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    url: str = "url",
) -> DataFrame:
    """Add each row's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties
    go to block rules, then to the rule with more host labels. If no rule matches, ``rule`` is null
    and the verdict is ``default``. A rule with a null path covers its whole host, and rules with a
    missing host or unknown verdict are ignored.

    Each URL is exploded into host suffixes and path prefixes, capped at the maximum rule depth to
    bound the fan-out for very long URLs. These are joined to the rules on the first
    ``prefix_bytes`` bytes of their digests, and matches are verified against the full digest.

    A null URL, or one without ``://``, has an empty host and path. Every input row is returned
    exactly once, including duplicates. The four new columns overwrite any of the same name.
    """
    parsed_df = nest_input(pages, host=extract_host(url), path=extract_path(url))
    best_rules = materialize(
        _find_best_rules(parsed_df.select("host", "path"), rules, prefix_bytes)
    )
    return unnest_input(
        lookup_join(parsed_df, best_rules, ["host", "path"]),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", F.lit(default)),
    )
