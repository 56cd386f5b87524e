"""Parse resource declarations from code, HCL and YAML, and resolve the references between them."""

from collections.abc import Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from stackquarry.functions.arrays import (
    bind_once,
    coalesce_to_empty,
    collect_sorted_set,
)
from stackquarry.functions.scanning import to_block_style, scan_declarations
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.sizing import collect_bounded
from stackquarry.runtime.workspace import checkpoint

MAX_CALL_NAMES = 100_000

_COMMENT_LINE = r"(?md)^[ \t]*+(?://|#).*"
_CALL = r"(?<!\w)(\w++)\.(?:New)?+(\w++)\("
_HCL_TYPE = r'(?md)^[ \t]*+resource[ \t]++"([^"\n]++)"'
_YAML_TYPE = r"""(?md)^[ \t]++[tT]ype:[ \t]*+["']?([^\s"']++)"""
_YAML_QUOTED = r""""(?:[^"\\\n]++|\\.)*+"|'[^'\n]*+'"""
# Matches a key and its indented block, including list items at the same indentation as the key.
_YAML_ENTRY = (
    r"""(?md)^([ \t]++)(?!- )[^\s:][^:\n]*+:.*+(?:\n(?:\1(?:[ \t]|- ).*+|[ \t]*+$))*+"""
)
_YAML_LITERAL = r"(?!.*\$\{|null\s*$)[^\s\[{|>!~](?:.*\S)?"
_YAML_SETTING = rf"(?md)^[ \t]++(?!Ref:)([\w.-]++):[ \t]++({_YAML_LITERAL})"
_YAML_DEPENDS_ON = r"(?d)[dD]ependsOn:(.*+(?:\n[ \t]*+- .*+)*+)"
_YAML_NON_SETTING = r"\A\s++(?:[tT]ype|[dD]ependsOn):"
_YAML_REFERENCE = (
    r"""(?U)(?:\$\{|(?:!Ref|!GetAtt|(?:\bRef|Fn::GetAtt)["']?:)[\s\["'-]++)([\w-]++)"""
)

_SETTINGS_TYPE = pa.list_(pa.struct({"prop": pa.string(), "val": pa.string()}))
_DECLARATION_TYPE = pa.struct(
    {
        "spelling": pa.string(),
        "variable": pa.string(),
        "parent": pa.int32(),
        "name": pa.string(),
        "settings": _SETTINGS_TYPE,
        "inner_settings": _SETTINGS_TYPE,
        "depends_on": pa.list_(pa.string()),
        "mentions": pa.list_(pa.string()),
    }
)


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _extract_first(text: Column, pattern: str) -> Column:
    return get(_extract_all(text, pattern, 1), 0)


def _normalize_call_name(call: Column) -> Column:
    """Normalize a constructor call, so that ``ec2.NewVpc(`` and ``Ec2.Vpc(`` both become ``ec2.vpc``."""
    return lower(regexp_replace(call, _CALL, "$1.$2"))


def _unquote(value: Column) -> Column:
    return regexp_replace(value, r"""(?s)\A(["'`])(.*)\1\z""", "$2")


def extract_call_names(code: Column) -> Column:
    """Return the normalized name of every ``module.Class(`` call outside comment lines, including duplicates."""
    return transform(
        _extract_all(regexp_replace(code, _COMMENT_LINE, ""), _CALL),
        _normalize_call_name,
    )


def extract_declared_types(template: Column, language: Column) -> Column:
    """Return the resource types in a template: as written for YAML and HCL, or as call names for code."""
    return (
        when(language == "yaml", _extract_all(template, _YAML_TYPE, 1))
        .when(language == "hcl", _extract_all(template, _HCL_TYPE, 1))
        .otherwise(extract_call_names(template))
    )


def find_declarations(
    sources: DataFrame,
    aliases: DataFrame,
    yaml_section: str = "resources",
    follow_imports: bool = True,
) -> DataFrame:
    """Parse each source's full ``content`` according to its ``language`` and return one row per declared resource.

    Drops ``content`` and adds the 1-based ``position``, the type as written (``spelling``), the ``variable``, the
    literal ``name`` and the enclosing ``parent`` declaration. ``settings`` holds top-level literal properties and
    ``inner_settings`` those of nested objects. ``depends_on`` lists explicit dependencies and ``mentions`` other
    referenced names. For code, the alias table determines which calls declare resources.
    """
    alias_rows = collect_bounded(
        aliases.select("call_name").distinct(), MAX_CALL_NAMES, "call names"
    )
    call_names = frozenset(row.call_name for row in alias_rows)
    as_row = attrgetter(*_DECLARATION_TYPE.names)

    @arrow_udf(from_arrow_type(pa.list_(_DECLARATION_TYPE)))
    def scan(texts: pa.Array, languages: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py() or "", language.as_py())
            for text, language in zip(texts, languages, strict=True)
        )
        parsed = (
            list(map(as_row, scan_declarations(*pair, call_names, follow_imports)))
            for pair in pairs
        )
        return pa.array(parsed, pa.list_(_DECLARATION_TYPE))

    @arrow_udf("string")
    def normalize_yaml(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and to_block_style(text) for text in texts.to_pylist()], pa.string()
        )

    content = col("content")
    is_yaml = col("language") == "yaml"
    other_cols = sources.drop("content").columns
    clean_yaml = when(
        is_yaml,
        regexp_replace(content, rf"(?d)(?<=\s)({_YAML_QUOTED})|\r|(?<!\S)#.*", "$1"),
    )
    sources = sources.withColumns(
        {"_yaml": clean_yaml, "_scanned": scan(when(~is_yaml, content), "language")}
    )
    yaml = coalesce(
        normalize_yaml(when(col("_yaml").rlike(r":\s*+\{"), col("_yaml"))), "_yaml"
    )
    entries = transform(_yaml_entries(yaml, yaml_section), _parse_yaml_entry)
    declarations = when(is_yaml, entries).otherwise(col("_scanned"))
    parsed = sources.select(
        *other_cols, posexplode(declarations).alias("position", "declaration")
    )
    return parsed.select(
        *other_cols, (col("position") + 1).alias("position"), "declaration.*"
    )


def _yaml_entries(text: Column, section: str) -> Column:
    """Return the text of each entry under a top-level key, with quotes stripped from simple keys."""
    unquoted = regexp_replace(
        text, r"""(?md)^([ \t]*+)(["'])([\w.-]++)\2:[ \t]*+""", "$1$3: "
    )
    return _extract_all(
        regexp_extract(unquoted, rf"(?md)^{section}:[ \t]*+((?:\n(?!\S).*+)*+)", 1),
        _YAML_ENTRY,
    )


def _parse_yaml_entry(entry: Column) -> Column:
    def children(parent: Column) -> Column:
        return _extract_all(regexp_replace(parent, r"(?d)\A.*", ""), _YAML_ENTRY)

    def get_properties(child: Column) -> Column:
        top_level = when(child.rlike(_YAML_NON_SETTING), array()).otherwise(
            array(child)
        )
        return when(child.rlike(r"\A\s++[pP]roperties:"), children(child)).otherwise(
            top_level
        )

    def parse_settings(lines: Column) -> Column:
        def parse_setting(line: Column) -> Column:
            prop, value = (
                regexp_extract(line, _YAML_SETTING, group) for group in (1, 2)
            )
            return struct(prop.alias("prop"), _unquote(value).alias("val"))

        return transform(lines, parse_setting)

    def build_declaration(top_level: Column) -> Column:
        name = _unquote(_extract_first(entry, r"\A\s*+([^:]++):"))
        parts = (
            _extract_first(array_join(first_lines(children(entry)), "\n"), _YAML_TYPE),
            name,
            lit(None).cast("int"),
            name,
            parse_settings(top_level),
            parse_settings(
                array_except(
                    F.filter(_extract_all(entry, _YAML_SETTING), is_setting), top_level
                )
            ),
            _extract_all(regexp_extract(entry, _YAML_DEPENDS_ON, 1), r"(?U)\w[\w-]*+"),
            _extract_all(entry, _YAML_REFERENCE, 1),
        )
        return struct(
            *(
                part.alias(field.name)
                for part, field in zip(parts, _DECLARATION_TYPE, strict=True)
            )
        )

    def is_setting(line: Column) -> Column:
        return ~line.rlike(_YAML_NON_SETTING)

    def first_lines(entries: Column) -> Column:
        return transform(entries, lambda text: substring_index(text, "\n", 1))

    property_lines = array_join(
        first_lines(flatten(transform(children(entry), get_properties))), "\n"
    )
    return bind_once(_extract_all(property_lines, _YAML_SETTING), build_declaration)


def resolve_declaration_references(
    declarations: DataFrame, source_keys: Sequence[str], program_col: str | None = None
) -> DataFrame:
    """Resolve the names referenced by each declaration to ``targets``, and list the target names in ``refs``.

    A declaration is keyed by ``source_keys`` and ``position``. A variable resolves to its nearest preceding
    declaration, falling back to the first later one, and a parent references the declarations nested in it. An
    explicit dependency may also match a resource name. If ``program_col`` is given, unresolved variables are then
    looked up in the program's other sources, and unmatched explicit dependencies stay in ``refs`` as written.
    """
    declarations = checkpoint(declarations)
    key_cols = [*source_keys, "position"]
    self_ref = struct(*key_cols, "name")

    def events(
        names: Column | str, is_stated: bool = False, **defined: Column
    ) -> Column:
        bindings = [
            defined.get(kind, when(lit(False), self_ref)).alias(kind)
            for kind in ("assigned", "named")
        ]
        return transform(
            names,
            lambda name: struct(
                name.alias("word"), lit(is_stated).alias("is_stated"), *bindings
            ),
        )

    definitions = events(array("variable"), assigned=self_ref), events(
        array("name"), named=self_ref
    )
    uses = events(array_distinct("depends_on"), is_stated=True), events(
        array_distinct("mentions")
    )
    symbols = declarations.select(
        *key_cols, *filter(None, [program_col]), inline(concat(*definitions, *uses))
    )
    symbol_window = Window.partitionBy(*source_keys, "word").orderBy("position")
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target = coalesce(
        F.max("assigned").over(
            symbol_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.min("assigned").over(full_window),
        when(col("is_stated"), F.min("named").over(full_window)),
    )
    refs = (
        symbols.dropna(subset="word")
        .withColumn("target", target)
        .where(coalesce("assigned", "named").isNull())
    )
    unresolved = lit(None)
    if program_col:
        program_vars = declarations.groupBy(
            program_col, col("variable").alias("word")
        ).agg(F.min(self_ref).alias("elsewhere"))
        refs = skew_join(refs, program_vars, [program_col, "word"], "left").withColumn(
            "target", coalesce("target", "elsewhere")
        )
        unresolved = when(col("is_stated"), col("word"))

    nested = declarations.dropna(subset="parent").select(
        *source_keys, "parent", self_ref, "name"
    )
    links = refs.select(
        *key_cols,
        "target",
        when(isnull("target"), unresolved).otherwise(col("target.name")).alias("ref"),
    )
    is_self_ref = struct(*key_cols).eqNullSafe(col("target").dropFields("name"))
    links = links.where(~is_self_ref).union(nested).groupBy(*key_cols)
    links = links.agg(
        collect_sorted_set("ref").alias("refs"),
        collect_sorted_set("target").alias("targets"),
    )
    resolved = declarations.drop("variable", "parent", "depends_on", "mentions").join(
        links, key_cols, "left"
    )
    return resolved.withColumns(
        {name: coalesce_to_empty(name) for name in ("refs", "targets")}
    )
