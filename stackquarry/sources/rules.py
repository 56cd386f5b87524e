"""Load and match the rules used to scan source files and settings.

Rules are hand-written configuration, so they are collected once, with a size limit, and embedded in the query plan
as literals. This avoids a join when matching.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, forall, when

from stackquarry.functions.arrays import bind_once, contains_all, nested_literal
from stackquarry.runtime.sizing import collect_bounded
from stackquarry.sources.tables import read_table

MAX_RULES = 100_000

_RULES_SCHEMA = (
    "array<struct<rule_id:bigint,label:string,terms:array<string>,allowed:boolean>>"
)


@dataclass(frozen=True)
class RuleBook:
    """Scan rules sorted by ``rule_id``. A rule matches when all of its terms are present."""

    rows: tuple[Row, ...]

    @classmethod
    def from_table(cls, scan_rules: DataFrame) -> "RuleBook":
        """Collect the rules from a DataFrame with the ``scan_rules`` schema."""
        return cls(
            tuple(
                sorted(
                    collect_bounded(scan_rules, MAX_RULES, "scan rules"),
                    key=lambda row: row.rule_id,
                )
            )
        )

    def labels(self, rule_set: str) -> list[str]:
        """Return the sorted distinct labels of a rule set."""
        return sorted({row.label for row in self.rows if row.rule_set == rule_set})

    def terms(self, rule_set: str) -> set[str]:
        """Return all non-null terms of a rule set."""
        return {
            term for row in self.rows if row.rule_set == rule_set for term in row.terms
        } - {None}

    def matching_text(self, rule_set: str, text: Column) -> Column:
        """Return an array of the rules (``rule_id``, ``label``, ``allowed``) whose terms all occur in ``text``."""
        rules = nested_literal(
            [row.asDict() for row in self.rows if row.rule_set == rule_set],
            _RULES_SCHEMA,
        )

        def matches(rule: Column, value: Column) -> Column:
            return value.isNotNull() & forall(
                rule.terms, lambda term: value.contains(term)
            )

        return bind_once(
            text, lambda value: F.filter(rules, lambda rule: matches(rule, value))
        )

    def matching_items(
        self, rule_set: str, items: Column, term_as: Callable[[str], str] = str
    ) -> Column:
        """Like :meth:`matching_text`, but match rules whose terms, mapped by ``term_as``, are all in ``items``."""
        rules = [
            row.asDict() | {"terms": [term_as(term) for term in row.terms]}
            for row in self.rows
            if row.rule_set == rule_set and None not in row.terms
        ]
        # Prefilter: most rows contain no rule's last term, so one overlap check avoids evaluating every rule.
        last_terms = nested_literal(
            sorted({term for rule in rules for term in rule["terms"][-1:]}),
            "array<string>",
        )
        unconditional_rules = nested_literal(
            [rule for rule in rules if not rule["terms"]], _RULES_SCHEMA
        )

        def match_rules(values: Column) -> Column:
            matched = F.filter(
                nested_literal(rules, _RULES_SCHEMA),
                lambda rule: contains_all(values, rule.terms),
            )
            return when(arrays_overlap(values, last_terms), matched).otherwise(
                unconditional_rules
            )

        return bind_once(items, match_rules)


def read_rules(spark: SparkSession, data_dir: str) -> RuleBook:
    """Load the scan rules from a data directory."""
    return RuleBook.from_table(read_table(spark, data_dir, "scan_rules"))
