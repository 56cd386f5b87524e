"""Extract resource declarations from source code by tracking bracket nesting, which a regex alone cannot do.

All supported languages declare a resource with a constructor call or, in HCL, a labelled block. A single token
scanner therefore handles them all, including code that does not compile.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

# An unterminated string ends at the end of its line, so the same text is never rescanned for a closing quote.
_STRING = r"""(?:"(?:[^"\\\n]++|\\.)*+"?+|'(?:[^'\\\n]++|\\.)*+'?+|`[^`]*+`?+)"""
_NUMBER = r"-?\d[\w.]*+"
_SLASH_COMMENT = r"//[^\n]*+|/\*(?s:.*?)(?:\*/|\Z)"
# Per-language patterns for comments and for multiline or prefixed strings.
_LANGUAGE_PATTERNS = {
    "python": r"#[^\n]*+|(?P<prefix>[fFrRuU]{0,2}+)(?P<mark>\"\"\"|''')(?P<body>(?s:\\.|.)*?)(?:(?P=mark)|\Z)"
    rf"|(?P<short_prefix>[fFrRuU]{{1,2}}+)(?P<short>{_STRING})",
    "hcl": rf"#[^\n]*+|{_SLASH_COMMENT}|<<-?(?P<mark>\w++)\r?\n(?P<body>(?s:.*?))(?:(?m:^)[ \t]*+(?P=mark)\b|\Z)",
}
# Go wraps its literals, as in jsii.String("logs").
_TOKEN = (
    rf"(?:jsii|pulumi)\.[A-Z]\w*+\((?P<wrapped>{_STRING}|{_NUMBER}|true|false)\)"
    rf"|(?P<token>{_STRING}|{_NUMBER}|\.?[^\W\d]\w*+(?:\.\w++)*+|:=|[=!<>]=|=>|[^\s@])"
)
_LITERAL = re.compile(
    rf"""(["'`])(?!.*\$\{{)(?P<text>.*)\1|{_NUMBER}|(?i:true|false)""", re.DOTALL
)
_VARIABLE_REFERENCE = re.compile(r"(?:(?:self|this)\.)?([^\W\d]\w*)(\.\w+)?")
# Import statement patterns, matched against tokens joined by single spaces.
_IMPORT_PATTERNS = [
    r"""\bimport (?:\w+ , )?\{ (?P<members>[^{}]*)\} from ["'](?P<path>[^"' ]+)""",
    r"""\{ (?P<members>[^{}]*)\} = require \( ["'](?P<path>[^"' ]+)""",
    r"""\bimport (?:\* as )?(?P<alias>\w+) from ["'](?P<path>[^"' ]+)""",
    r"""\b(?P<alias>\w++) = require \( ["'](?P<path>[^"' ]+)""",
    r"""(?:\bimport (?:\( )?|" )(?!import )(?P<alias>\w+) "(?P<path>[\w.-]+/[^" ]+)""",
    r"\bfrom (?P<path>[\w.]+) import (?:\( )?(?P<members>[\w*]+(?: as \w+)?(?: , \w+(?: as \w+)?)*)",
    r"\b(?:import|using) (?:(?P<alias>\w+) = )?(?P<path>\w+\.[\w.]+)(?: as (?P<renamed>\w+))?",
]


@dataclass(slots=True)
class Declaration:
    """A parsed resource declaration. ``parent`` is the 1-based position of the enclosing declaration."""

    spelling: str
    variable: str | None
    parent: int | None
    name: str | None = None
    settings: list[tuple[str, str]] = field(default_factory=list)
    inner_settings: list[tuple[str, str]] = field(default_factory=list)
    depends_on: list[str] = field(default_factory=list)
    mentions: list[str] = field(default_factory=list)


@dataclass(slots=True)
class _BracketScope:
    """Scanner state for an open bracket: its owning declaration, enclosing property and current property."""

    position: int | None = None
    outer_key: str | None = None
    key: str | None = None
    takes_name: bool = False
    is_builder: bool = False


def scan_declarations(
    code: str, language: str, call_names: Container[str], follow_imports: bool
) -> list[Declaration]:
    """Return declarations at any depth in source order. Settings and names attach to the innermost declaration."""
    matches = re.finditer(
        f"{_LANGUAGE_PATTERNS.get(language, _SLASH_COMMENT)}|{_TOKEN}", code
    )
    tokens = [
        token
        for match in matches
        if (
            token := match["token"]
            or match["wrapped"]
            or _normalize_string_literal(match)
        )
    ]
    tokens += [";"] * 5
    imports = _parse_imports(" ".join(tokens)) if follow_imports else None
    declarations = []
    stack = [_BracketScope()]
    last_closed = _BracketScope()
    for i, token in enumerate(tokens[:-5]):
        scope, prev_token = stack[-1], tokens[i - 1]
        if token in ("(", "[", "{"):
            new_scope = _BracketScope(scope.position, scope.key or scope.outer_key)
            if language == "hcl":
                if token == "{" and tokens[i - 3] == "resource" and len(stack) == 1:
                    resource_type = tokens[i - 2].strip('"')
                    name = prev_token.strip('"')
                    declarations.append(
                        Declaration(
                            resource_type, f"{resource_type}.{name}", None, name
                        )
                    )
                    new_scope = _BracketScope(len(declarations))
                else:
                    new_scope.outer_key = new_scope.outer_key or prev_token
            elif token == "(" and (
                call_name := _resolve_resource_call(prev_token, call_names, imports)
            ):
                declarations.append(
                    Declaration(
                        call_name,
                        None if scope.position else _find_assigned_variable(tokens, i),
                        scope.position,
                    )
                )
                new_scope = _BracketScope(
                    len(declarations),
                    takes_name=True,
                    is_builder=prev_token.endswith(".Builder.create"),
                )
            elif token == "(" and prev_token.startswith(".") and tokens[i - 2] == ")":
                new_scope = (
                    _BracketScope(last_closed.position, is_builder=True)
                    if last_closed.is_builder
                    else new_scope
                )
                new_scope.key = None if prev_token == ".with" else prev_token[1:]
            stack.append(new_scope)
        elif token in (")", "]", "}"):
            last_closed = stack.pop() if len(stack) > 1 else _BracketScope()
        elif token in (",", ";"):
            scope.key = scope.key if tokens[i - 3] == ".with" else None
        elif scope.position:
            _parse_value_token(
                tokens,
                i,
                scope,
                declarations[scope.position - 1],
                is_hcl=language == "hcl",
            )
    return declarations


def _normalize_string_literal(match: re.Match) -> str | None:
    """Convert a heredoc or a triple-quoted or prefixed Python string to a plain literal with ``${`` interpolation."""
    groups = match.groupdict()
    text = groups["short"][1:-1] if groups.get("short") else groups.get("body")
    if text is None:
        return None
    if "f" in (groups.get("prefix") or groups.get("short_prefix") or "").lower():
        text = re.sub(
            r"\{\{|\}\}|\{",
            lambda brace: "${" if brace[0] == "{" else brace[0][0],
            text,
        )
    return '"' + text.replace("\r\n", "\n") + '"'


def _parse_value_token(
    tokens: list[str],
    i: int,
    scope: _BracketScope,
    declaration: Declaration,
    is_hcl: bool,
) -> None:
    """Record a token as a property name, a standalone literal value or a variable reference."""
    prev_token = tokens[i - 1]
    token = tokens[i]
    next_token = tokens[i + 1]
    if (
        next_token in (":", "=")
        and prev_token != "?"
        or tokens[i - 2 : i] == [".with", "("]
    ):
        scope.key = token.strip("\"'")
    elif literal := _LITERAL.fullmatch(token):
        is_value_end = (
            next_token in (",", ")", "}", ";")
            or is_hcl
            and next_token.isidentifier()
            and next_token != "if"
        )
        value = token if literal["text"] is None else literal["text"]
        if is_value_end and prev_token in (":", "=", "(", ",") and tokens[i - 3] != "?":
            if scope.key:
                (
                    declaration.inner_settings
                    if scope.outer_key
                    else declaration.settings
                ).append((scope.key, value))
            elif scope.takes_name and declaration.name is None:
                declaration.name = literal["text"]
    elif next_token not in ("(", "{") or "." in token:
        in_depends_on = (scope.key or scope.outer_key or "").lower() in (
            "dependson",
            "depends_on",
        )
        refs = (
            declaration.depends_on
            if in_depends_on and next_token != "(" and token != "new"
            else declaration.mentions
        )
        for ref in filter(None, map(_VARIABLE_REFERENCE.match, token.split("${"))):
            refs.append(ref[0] if is_hcl else ref[1])


def _find_assigned_variable(tokens: list[str], i: int) -> str | None:
    """Return the assignment target of the call opening at ``i``, skipping a type annotation or Go's error result."""
    i -= 3 if tokens[i - 2] == "new" else 2
    has_extra_tokens = (
        tokens[i - 2] == ":"
        and tokens[i - 3] != ")"
        and tokens[i - 1].rpartition(".")[2][:1].isupper()
    )
    has_extra_tokens |= tokens[i - 2] == "," and tokens[i - 1] in ("err", "_")
    target = _VARIABLE_REFERENCE.fullmatch(tokens[i - 3 if has_extra_tokens else i - 1])
    return target[1] if target and tokens[i] in ("=", ":=") else None


def _parse_imports(statements: str) -> dict[str, list[str]]:
    """Map each imported name to its candidate dotted paths. Possible wildcard imports are listed under ``*``."""
    paths = defaultdict(list)
    for pattern in _IMPORT_PATTERNS:
        for groups in (match.groupdict() for match in re.finditer(pattern, statements)):
            path = groups["path"].replace("/", ".")
            if "members" in groups:
                for member_tokens in filter(
                    None, map(str.split, groups["members"].split(","))
                ):
                    paths[member_tokens[-1]].append(
                        path if member_tokens == ["*"] else f"{path}.{member_tokens[0]}"
                    )
            elif alias := groups["alias"] or groups.get("renamed"):
                paths[alias].append(path)
            else:
                paths[path.rpartition(".")[2]].append(path)
                paths["*"].append(path)
    return paths


def _resolve_resource_call(
    callee: str, call_names: Container[str], imports: dict[str, list[str]] | None
) -> str | None:
    """Resolve a callee to a known call name, if any. If ``imports`` is None, use its module and class as written."""
    if imports is None:
        raw_name = ".".join(callee.split(".")[-2:])
        return raw_name if raw_name.lower() in call_names else None
    return next(
        (
            candidate
            for candidate in _candidate_call_names(callee, imports)
            if candidate in call_names
        ),
        None,
    )


def _candidate_call_names(callee: str, imports: dict[str, list[str]]) -> Iterator[str]:
    """Yield a callee's candidate ``module.class`` names. ``ec2.NewVpc`` and ``Ec2.Vpc`` both yield ``ec2.vpc``."""
    callee = callee.removesuffix(".Builder.create")
    first, dot, rest = callee.partition(".")
    resolved = [path + dot + rest for path in imports.get(first, ())]
    for path in (
        [*resolved, callee]
        if resolved or dot
        else [f"{path}.{callee}" for path in imports.get("*", ())]
    ):
        module, _, name = path.rpartition(".")
        yield f"{module.rpartition('.')[2]}.{name.removeprefix('New')}".lower()
        if path != callee:
            yield f"{re.split('[._-]', module)[-1]}.{name}".lower()


def to_block_style(yaml: str) -> str:
    """Convert YAML flow mappings that follow a key to block style. Lists stay on one line."""
    parts, stack, indent = [], [], ""
    for token in re.findall(
        rf"(?<![^\s,:\[{{]){_STRING}|\$\{{[^{{}}\n]*+\}}|\n[ \t]*+|[ \t]++|\w++|.", yaml
    ):
        if token.isspace():
            indent = token[1:] if token[0] == "\n" and not stack else indent
            token = "" if stack and parts[-1].isspace() else " " if stack else token
        elif (
            token == "{"
            and "".join(parts[-3:]).rstrip().endswith(":")
            and stack[-1:] != ["kept"]
        ):
            stack.append("opened")
            token = f"\n{indent}{' ' * len(stack)}"
        elif stack and token in ("{", "["):
            stack.append("kept")
        elif stack and token in ("}", "]"):
            token = token if stack.pop() == "kept" else " "
        elif token == "," and stack[-1:] == ["opened"]:
            token = f"\n{indent}{' ' * len(stack)}"
        parts += filter(None, [token])
    return "".join(parts)
