"""Extract resources from Terraform, CloudFormation and CDK templates and classify how edits change them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_overlap,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from stackquarry.functions.arrays import nested_literal, coalesce_to_empty
from stackquarry.operators.declarations import (
    find_declarations,
    resolve_declaration_references,
)

LANGUAGES = ("hcl", "python", "typescript", "yaml")
SIDES = ("initial", "expected")


def template_declarations(
    edits: DataFrame, aliases: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Return declarations per ``edit_id`` and ``side``, with their own ``settings`` as sorted ``prop=val`` strings."""
    texts = inline(
        array(
            *(
                struct(lit(s).alias("side"), col(f"{s}_text").alias("content"))
                for s in sides
            )
        )
    )
    templates = (
        edits.filter(col("language").isin(*LANGUAGES))
        .select("edit_id", "language", texts)
        .dropna()
    )
    declarations = find_declarations(
        templates, aliases, yaml_section="Resources", follow_imports=False
    )
    settings = transform(
        "settings", lambda setting: concat_ws("=", setting.prop, setting.val)
    )
    declarations = declarations.withColumn(
        "settings", sort_array(array_distinct(settings))
    ).drop("inner_settings", "language")
    return declarations.withColumnRenamed("spelling", "resource_type")


def template_resources(
    edits: DataFrame, aliases: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Extend :func:`template_declarations` with ``refs``, the names of referenced resources in the same template."""
    resolved = resolve_declaration_references(
        template_declarations(edits, aliases, sides), ["edit_id", "side"]
    )
    return resolved.select(
        "edit_id", "side", "position", "resource_type", "name", "settings", "refs"
    )


def classify_mutations(
    edits: DataFrame, aliases: DataFrame, security_props: Sequence[str]
) -> DataFrame:
    """Count each edit's added, removed and modified resources, and derive ``changed_props`` and ``mutation_type``.

    Resources are matched by type and name, so ordering, comments and references do not affect the result.
    """
    grouped = template_declarations(edits, aliases).groupBy(
        "edit_id", "resource_type", "name"
    )
    resources = grouped.agg(
        *(collect_set(when(col("side") == s, col("settings"))).alias(s) for s in SIDES)
    )
    (in_initial, in_expected), (before, after) = (size(s) > 0 for s in SIDES), map(
        flatten, SIDES
    )
    settings_diff = when(
        in_initial & in_expected,
        concat(array_except(before, after), array_except(after, before)),
    )
    changed_props = transform(
        settings_diff, lambda setting: substring_index(setting, "=", 1)
    )
    changes = resources.groupBy("edit_id").agg(
        count_if(~in_initial).alias("n_added"),
        count_if(~in_expected).alias("n_removed"),
        count_if(size(settings_diff) > 0).alias("n_modified"),
        sort_array(array_distinct(flatten(collect_set(changed_props)))).alias(
            "changed_props"
        ),
    )

    count_cols = ["n_added", "n_removed", "n_modified"]
    n_change_types = sum((col(name) > 0).cast("int") for name in count_cols)
    mutation_type = (
        when(n_change_types == 0, "none")
        .when(n_change_types > 1, "mixed")
        .when(col("n_added") > 0, "add_resource")
        .when(col("n_removed") > 0, "remove_resource")
        .when(
            arrays_overlap(
                "changed_props", nested_literal(security_props, "array<string>")
            ),
            "change_security_setting",
        )
        .otherwise("modify_property")
    )
    all_edits = (
        edits.select("edit_id", "template_format")
        .join(changes, "edit_id", "left")
        .fillna(0, count_cols)
    )
    return all_edits.withColumn(
        "changed_props", coalesce_to_empty("changed_props")
    ).withColumn("mutation_type", mutation_type)
