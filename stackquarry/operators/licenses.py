"""License detection and redistribution checks for repositories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from stackquarry.functions.arrays import bind_once, collect_sorted_set
from stackquarry.functions.paths import is_inside, is_license_file
from stackquarry.sources.rules import RuleBook

UNKNOWN_LICENSE = "Other"


def classify_licenses(files: DataFrame, rules: RuleBook) -> DataFrame:
    """Return ``n_license_files``, ``licenses`` and the ``redistributable`` flag for each ``repository``.

    The flag is conservative: it requires a license file, and every license must be recognised and allow redistribution.
    """
    path = col("path")
    is_license = is_license_file(path) & ~is_inside(path)
    verdicts = posexplode_outer(
        when(is_license, _classify_license(col("content"), rules))
    )
    return (
        files.select("repository", verdicts.alias("position", "verdict"))
        .groupBy("repository")
        .agg(
            count_if(col("position") == 0).alias("n_license_files"),
            collect_sorted_set("verdict.label").alias("licenses"),
            coalesce(bool_and("verdict.allowed"), lit(False)).alias("redistributable"),
        )
    )


def _classify_license(content: Column, rules: RuleBook) -> Column:
    """Return one or more ``label``, ``allowed`` structs for a license text, ignoring case and line wrapping."""

    def make_verdict(label: Column, allowed: Column) -> Column:
        return struct(label.alias("label"), allowed.alias("allowed"))

    matched_rules = rules.matching_text(
        "license", regexp_replace(lower(content), r"\s+", " ")
    )
    recognised = transform(
        matched_rules,
        lambda rule: make_verdict(rule.label, rule.allowed.eqNullSafe(True)),
    )
    unknown = array(make_verdict(lit(UNKNOWN_LICENSE), lit(False)))
    return bind_once(
        recognised,
        lambda verdicts: when(size(verdicts) > 0, verdicts).otherwise(unknown),
    )
