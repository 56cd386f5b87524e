"""A small synthetic test dataset in which nearly every row is deliberately malformed, duplicated or an edge case."""

import random
from datetime import UTC, datetime, timedelta

from tests.tables import resource, make_source_file

BIG_ID = 2**53 + 1
START = datetime(2022, 11, 1, tzinfo=UTC)
EDGE_CASE_TEXTS = [
    'a, "b"\nc',
    "line\r\nend\r",
    " padded ",
    "c:\\d\\",
    '\\"',
    "基盤 🚀 ｚ",
    "#hash",
    "NA",
    "",
    " ",
    '""',
    None,
]
RESOURCE_TYPES = ["bucket", "function", "queue", "role", "table"]

_rng = random.Random(5)


def _make_repository(id_: int | None, **fields) -> dict:
    return {
        "id": id_,
        "url": f"https://code.example/{id_}",
        "downloaded": True,
        "redistributable": True,
        **fields,
    }


def _make_program(
    id_: str | None,
    solution: str | None = "AWS CDK",
    language: str | None = "typescript",
    **fields,
) -> dict:
    location = (
        {"repository": int(id_.split("/")[0]), "directory": id_.rpartition("/")[0]}
        if id_ and "/" in id_
        else {}
    )
    return {
        "id": id_,
        "solution": solution,
        "language": language,
        "testing": "[]",
        "tests": "[]",
        **location,
        **fields,
    }


def _make_hit(
    hit_id: int, repository: int, offset_minutes: int, listing: str = "cdk", **fields
) -> dict:
    fetched_at = START + timedelta(minutes=offset_minutes, microseconds=7)
    return {
        "hit_id": hit_id,
        "repository": repository,
        "listing": listing,
        "fetched_at": fetched_at,
        **fields,
    }


def _make_rules(**rule_sets: list[tuple]) -> list[dict]:
    rules = [(name, *rule) for name, rule_set in rule_sets.items() for rule in rule_set]
    columns = ("rule_set", "label", "terms", "allowed")
    return [
        {"rule_id": i, **dict(zip(columns, rule, strict=False))}
        for i, rule in enumerate(rules)
    ][::-1]


def _random_vector() -> list[float]:
    return [_rng.gauss(0, 1) for _ in range(32)]


def _random_program(program_index: int) -> list[dict]:
    tool = _rng.choice(["cdk", "pulumi"])
    names = [f"r{i}" for i in range(_rng.randint(1, 7))]
    return [
        resource(
            f"{program_index % 9 + 1}/p{program_index}/cdk.json",
            name,
            f"{tool}:{_rng.choice(['aws', 'aws', 'gcp'])}:{_rng.choice(RESOURCE_TYPES)}",
            _rng.sample(names, min(len(names), _rng.randint(0, 2))),
            public=_rng.choice(["true"] + ["false"] * 24),
            label=f"{program_index}{name}",
        )
        for name in names
    ]


def _random_change(change_id: int) -> dict:
    return {
        "change_id": change_id * 7 % 200,
        "repository": 1,
        "program": f"1/p{_rng.randrange(8)}",
        "committed_at": _rng.choice(
            [
                None,
                *(datetime(2021, month, 30, 23, tzinfo=UTC) for month in range(3, 13)),
            ]
        ),
        "change_type": _rng.choice(["add", "add", "modify", "remove", "Add"]),
        "name": f"r{_rng.randrange(5)}",
        "resource_type": _rng.choice(
            [
                None,
                "custom",
                *(f"cdk:aws:{type_name}" for type_name in RESOURCE_TYPES[:3] * 2),
            ]
        ),
    }


def _make_edit(
    edit_id: int,
    request_id: int,
    language: str,
    initial: str | None,
    expected: str | None,
    **fields,
) -> dict:
    return {
        "edit_id": edit_id,
        "request_id": request_id,
        "template_format": {"yaml": "CFN", "hcl": "TF"}.get(language, "CDK"),
        "language": language,
        "request": "Add THE café_queue, add the 2nd",
        "initial_text": initial,
        "expected_text": expected,
        "request_embedding": _random_vector(),
        "expected_embedding": _random_vector(),
        **fields,
    }


INVALID_VECTORS = [
    None,
    [],
    [1.0] * 31,
    [0.0] * 32,
    *([value] + [1.0] * 31 for value in (None, float("nan"), float("inf"))),
]
_DUPLICATE_VECTOR = _random_vector()
_CHANGES = [_random_change(i) for i in range(200)]

EDGE_CASE_TABLES = {
    "repositories": [
        _make_repository(
            1,
            licenses="['MIT', \"it's\", 'MIT']",
            created="2020-03-31T23:30:00-01:00",
            forks=0,
            programs="[ ]",
        ),
        _make_repository(
            1,
            licenses="['it\\'s']",
            created="2019-12-31",
            updated="2022-01-01 00:00:00",
            forks=9,
        ),
        *[
            _make_repository(
                2,
                licenses="['MIT'",
                created="2021-02-30",
                forks=100,
                programs="['2/cdk.json']",
            )
        ]
        * 2,
        _make_repository(
            3,
            redistributable=None,
            licenses="[None]",
            created="2020-07-01T00:00:00.123456789+05:45",
            forks=10,
        ),
        _make_repository(
            3,
            licenses="[1]",
            created="17/03/2021",
            updated="2030-01-01",
            pushed="2020-01-01T24:00:00",
        ),
        _make_repository(
            4,
            redistributable=False,
            licenses="[]",
            created="2020-06-30 23:59:59",
            forks=-1,
            fork=True,
        ),
        _make_repository(
            6,
            licenses="['a'] x",
            created="2020-01-01\n",
            programs='["6/gone/cdk.json", "\\u00e9\\\\"]',
        ),
        _make_repository(BIG_ID, forks=7, archive=False),
        _make_repository(None, forks=0),
        {},
        *(
            _make_repository(20 + i, name=text, description=text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ],
    "programs": [
        _make_program(
            "1/cdk.json",
            testing="['awscdk', 'awscdk']",
            tests="['1/apix/a.test.ts']",
            description="b c\td",
        ),
        _make_program("1/cdk.json", "Pulumi", description="a b"),
        *[
            _make_program(
                "1/api/cdk.json", language="go", testing="[ ]", description=" x y z\n"
            )
        ]
        * 2,
        _make_program(
            "1/api/Pulumi.yaml",
            "Pulumi",
            "yaml",
            testing="junk",
            description="one two three",
        ),
        _make_program(
            "2/cdk.json",
            "aws cdk",
            "python ",
            testing="None",
            description="two\u00a0words only",
        ),
        _make_program(
            "3/a%_[x]/cdktf.json", "CDKTF", "Python", testing="['cdktf', 'other']"
        ),
        _make_program("3/b/cdktf.json", "CDKTF", "python", directory="NA"),
        _make_program("4/cdk.json", "🚀", "a.b`c"),
        _make_program("4/z/cdk.json", "ｚ", "solution"),
        _make_program("99/cdk.json", None, "N/A"),
        _make_program("5/cdk.json", repository=None),
        _make_program("null", repository=1, directory="1/api/deep"),
        {},
        *(
            _make_program(
                f"{i % 9 + 1}/p{i}/cdk.json",
                testing=["[]", "['awscdk']"][i % 3 == 0],
                name=text,
            )
            for i, text in enumerate(EDGE_CASE_TEXTS * 3)
        ),
    ],
    "testing_files": [
        *[
            {
                "file": "1/apix/a.test.ts",
                "language": "go",
                "techniques": "['awscdk']",
                "program": "1/cdk.json",
            }
        ]
        * 2,
        {
            "file": "1/t.cs",
            "language": "yaml",
            "keywords": "['[Fact]', 'new', 'new']",
            "program": "1/api/cdk.json",
        },
        {
            "file": "1/t.cs",
            "language": "csharp",
            "keywords": "['[Fact]",
            "program": "nowhere",
        },
        {"file": "nan", "techniques": "['cdktf']", "program": "2/cdk.json"},
        {"file": "9/lost.py", "program": "null"},
        {},
    ],
    "source_files": [
        make_source_file(
            "1/cdk.json",
            '{"context": {"app": "inner"}, "app": "npx ts-node a.ts", "name": " \\u00e9\\n"}',
        ),
        make_source_file(
            "1/api/cdk.json", '{"app": ["python"], "name": 7, "description": ""}'
        ),
        make_source_file(
            "1/api/Pulumi.yaml",
            "# name: no\r\nname: 'web'\r\nname: second\r\nruntime:\r\n  name: nodejs\r\ndescription: \"a'\r\n",
        ),
        make_source_file(
            "1/api/deep/main.go",
            'q := cloud.sqs.NewQueue(s, "q")\n\t// s3.Bucket(\n\x0b\r\nmy_s3.Bucket(s)',
        ),
        make_source_file(
            "1/api/__tests__/b.ts", "import '@aws-cdk/assert'\r// not a line start\n"
        ),
        make_source_file(
            "1/apix/a.test.ts",
            "import '@aws-cdk'; test('x')\nnew s3.Bucket(s); S3.NewBucket(s)",
        ),
        make_source_file("1/__init__.py", ""),
        make_source_file("1/LICENSE.txt", "The  MIT\r\n\tLicense"),
        make_source_file("1/.git", "a file, not a folder"),
        make_source_file("1/node_modules_old/x.JS", "x"),
        make_source_file("1/node_modules/m/cdk.json", "{}"),
        make_source_file("1/node_modules/m/LICENSE", "proprietary"),
        make_source_file("1/README.md", "Deploy deploy café cafe\u0301 a_b 基盤 ١٢"),
        make_source_file("2/cdk.json", '{"app": "python3 app.py", "name": "cut'),
        make_source_file("2/.git/HEAD", "ref"),
        make_source_file("2/binary.py", None),
        make_source_file("2/docs/copying", None),
        make_source_file("2/readme", "deploy it"),
        make_source_file("3/a%_[x]/cdktf.json", None),
        make_source_file("3/a%_[x]/bäume 基盤/t.cs", "  # [Fact] Pulumi"),
        make_source_file("3/Licence", "mit license, proprietary"),
        make_source_file("3/ReadMe.MD", "..."),
        make_source_file("4/Pulumi.yml", "runtime: ''\n  name: go\n"),
        make_source_file("4/x/Pulumi.yml", "runtime:\nname: top\n"),
        make_source_file("4/pulumi.yaml", "name: near miss"),
        make_source_file("4/LICENSE", "undecided terms"),
        make_source_file("7/orphan.test.js", "@aws-cdk test("),
        make_source_file("7/archive.tar.gz", "not compressed"),
        make_source_file(f"{BIG_ID}/cdk.json", "[1]"),
        *(make_source_file(f"30/{i}/cdk.json", "{}") for i in range(6)),
        *(
            make_source_file(f"30/{i}/a.ts", "S3.Bucket(\r\n" + "iam.NewRole(" * i)
            for i in range(6)
        ),
        make_source_file("loose", "no folder", repository=8),
    ],
    "archived_files": [
        make_source_file(
            "1/old.ts", "import { Bucket } from 'cdk/s3';\r\nnew Bucket(scope, name("
        ),
        make_source_file("1/lost.py", None),
    ],
    "intent_votes": [
        *[{"vote_id": 1, "program": "1/cdk.json", "intent": "web_app"}] * 2,
        {"vote_id": 2, "program": "2/cdk.json", "intent": None},
        {"vote_id": 3, "program": "unknown", "intent": "other"},
    ],
    "search_hits": [
        *[_make_hit(5, 1, 59, url="old", forks=1, updated=START)] * 2,
        _make_hit(3, 1, 60, "Pulumi", url="tie loser", updated=START),
        _make_hit(4, 1, 60, url=None, updated=START, created=START, fork=False),
        _make_hit(1, 2, 61, url="never updated"),
        _make_hit(2, 3, 14, "cdktf", url="stale", updated=START),
        _make_hit(6, BIG_ID, -500, "a,b/c"),
        *(
            _make_hit(10 + i, 50 + i, 15, name=text, description=text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ],
    "program_resources": [
        *[
            resource(
                "1/cdk.json",
                "a",
                "cdk:aws:function",
                ["b", "b", "a", None, "B", "gone"],
                port="22",
                cidr="*",
            )
        ]
        * 2,
        resource("1/cdk.json", "b", "cdk:aws:role", ["a", "c"], port="22", cidr=None),
        resource(
            "1/cdk.json",
            "c",
            "pulumi:gcp:function",
            [],
            public="true",
            access="public-read",
        ),
        resource("1/cdk.json", "🚀", "custom", ["ｚ", "a"], public="true "),
        resource("1/cdk.json", "ｚ", None, None, public="true") | {"repository": 77},
        resource("1/cdk.json", "", "cdk:aws:table", ["c"], port="80", cidr="10.0.0.0/8")
        | {"repository": 77},
        resource("2/cdk.json", "a", "CDK:AWS:ROLE", ["c"]) | {"settings": None},
        resource("2/cdk.json", "b", "cdk:aws:role")
        | {"settings": [None, {"prop": None, "val": "x"}]},
        resource("8/only/untyped", "a"),
        *(resource(f"30/{i}/cdk.json", "key", "cdk:aws:key") for i in range(10)),
        *(resource(f"30/{i}/cdk.json", "role", "cdk:aws:role") for i in range(9)),
        *(row for i in range(60) for row in _random_program(i)),
        *(
            resource(f"31/{i}/cdk.json", type_name, f"cdk:aws:{type_name}", refs)
            for i in range(5)
            for type_name, refs in {
                "function": ["queue", "table"],
                "queue": ["function"],
                "table": None,
            }.items()
        ),
    ],
    "resource_changes": _CHANGES + _CHANGES[::9],
    "program_vectors": [
        {"program": f"p{i}", "embedding": vector}
        for i, vector in enumerate(
            [
                *INVALID_VECTORS,
                *[_DUPLICATE_VECTOR] * 12,
                *(_random_vector() for _ in range(15)),
            ]
        )
    ],
    "template_edits": [
        _make_edit(1, 1, "yaml", "a\nb\n", "  a\r\nb\nb\nc"),
        _make_edit(2, 1, "yaml", "a", "x\ny\nz"),
        _make_edit(3, 1, "yaml", None, "x"),
        _make_edit(4, 1, "hcl", "a\nb", "", request=None),
        _make_edit(5, 1, "python", "", ""),
        _make_edit(6, 2, "yaml", "é🚀", "e🚀"),
        _make_edit(7, 2, "hcl", "a", "a\nb", request="..."),
        _make_edit(8, 2, "python", "a", "\ta\x0b"),
        _make_edit(
            20,
            4,
            "yaml",
            "a:\n  type: cdk:aws:role",
            "a:\n  Type: 'cdk:aws:role'\r\nb:\n  type: cdk:aws:role",
        ),
        _make_edit(
            21, 4, "hcl", 'resource "unused" "a" {\n}', '# resource "unused" "a" {'
        ),
        _make_edit(22, 4, "python", "s3.Bucket(a)", "s3.Bucket(b)\nos.getenv(c)"),
        *(
            _make_edit(10 + i, 3, "hcl", "a\nb", "a", request_embedding=invalid_vector)
            for i, invalid_vector in enumerate(INVALID_VECTORS)
        ),
    ],
    "scenarios": [
        {
            "scenario_id": 1,
            "prompt": "NA",
            "difficulty": 1,
            "resource_types": None,
            "embedding": _DUPLICATE_VECTOR,
        },
        {
            "scenario_id": 2,
            "prompt": "A role",
            "difficulty": 2,
            "resource_types": ["cdk:aws:role"] * 2,
            "embedding": _random_vector(),
        },
        {
            "scenario_id": 3,
            "prompt": "",
            "difficulty": 5,
            "resource_types": ["unused", "pulumi:gcp:role", None, "?"],
        },
    ],
    "scan_rules": _make_rules(
        keyword=[
            (word, [word])
            for word in (
                "@aws-cdk",
                "@aws-cdk/assert",
                "test(",
                "test(",
                "[Fact]",
                "Pulumi",
                "a.s",
            )
        ],
        technique=[
            ("awscdk", ["@aws-cdk", "test("]),
            ("awscdk_assert", ["@aws-cdk/assert"]),
            ("pulumi_unit", ["Pulumi", "[Fact]"]),
            ("cdktf", ["import"]),
            ("cdktf_tf", ["test(", None]),
        ],
        license=[
            ("MIT", ["mit license"], True),
            ("Proprietary", ["proprietary"], False),
            ("Open", ["undecided"], None),
        ],
        runtime=[
            ("typescript", ["ts-node"]),
            ("typescript", ["nodejs"]),
            ("javascript", ["node"]),
            ("go", ["go"]),
        ],
        setting=[
            ("public", ["access=public-read"]),
            ("public", ["public=true"]),
            ("open_port", ["port=22", "cidr=*"]),
        ],
    ),
    "resource_aliases": [
        {
            "resource_type": "unused",
            "solution": "CDKTF",
            "provider": "azure",
            "shared_type": "vault",
            "call_name": "a.b",
        },
        {
            "resource_type": "cdk:aws:key",
            "solution": "AWS CDK",
            "provider": "aws",
            "shared_type": "key",
            "call_name": "kms.key",
        },
        *(
            {
                "resource_type": f"{tool}:{provider}:{type_name}",
                "solution": solution,
                "provider": provider,
                "shared_type": type_name,
                "call_name": f"{module}.{type_name}",
            }
            for tool, solution in (("cdk", "AWS CDK"), ("pulumi", "Pulumi"))
            for provider in ("aws", "gcp")
            for type_name, module in zip(
                RESOURCE_TYPES, ("s3", "lambda", "sqs", "iam", "dynamodb"), strict=True
            )
        ),
    ],
}
