"""Synthetic labelled findings for training the secret scanner until triaged data is available.

Every value is randomly generated in the public format of its type. None is a real credential.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    from_json,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from fundtrail.llm.secret_scan import DICTIONARY

# Alphabets and syllables used to generate values.
HEX = string.hexdigits[:16]
BASE36 = string.ascii_uppercase + string.digits
BASE62 = string.ascii_letters + string.digits
BASE64 = BASE62 + "+/"
SYLLABLES = [
    a + b for a in "b ch d g h k l m n nd r s sch st t th w".split() for b in "aeiou"
]
SYLLABLES += "an at ed en er es ing keit ly nt on or ung".split()

# Context templates, where "@@" marks the position of the value.
PROSE_CONTEXTS = [
    "as they said @@ and so on",
    "of the\n@@, which is",
    "@@",
    "it was @@.",
    "so | @@ | in",
]
SECRET_CONTEXTS = [
    *(
        f'{name} = "@@"'
        for name in ("token", "api_key", "SECRET", "password", "client_secret")
    ),
    *(
        'and then token = "@@" in the',
        '"accessToken": "@@",',
        "auth: '@@'",
        "passwd: @@",
    ),
    *(
        "export API_TOKEN=@@",
        "DB_PASSWORD=@@\nDEBUG=1",
        "secret_access_key = @@",
        "?key=@@&q=1",
    ),
    *(
        "Authorization: Bearer @@",
        "my private key is @@ so",
        "postgres://app:@@@db/main",
    ),
]
DIGEST_CONTEXTS = [
    *(
        "commit @@\nAuthor:",
        "fixed in revision @@.",
        "sha256: @@",
        'checksum = "@@"',
        "md5=@@",
    ),
    *(
        '"integrity": "sha512-@@"',
        'ETag: "@@"',
        'request_id = "@@"',
        "data:image/png;base64,@@",
    ),
    *('key = load()\nhash = "@@"', '"id": "@@",'),
]
SETTING_CONTEXTS = [
    'name = "@@"',
    "class: @@",
    '"type": "@@",',
    "mode=@@",
    "import @@",
    "Note: @@ is",
]
# Noise that can precede any context and is independent of the label.
NOISE_PREFIXES = [
    "",
    "and so ",
    "ann@example.com ",
    "id = 7\n",
    "your commit has ",
    "a key.\nNow, ",
]
PATHS = [
    "",
    "web",
    "src/app.py",
    "lib/client.js",
    "config/prod.yaml",
    ".env",
    "docs/readme.md",
]
DIGEST_PATHS = [*PATHS, "package-lock.json", "go.sum", "CHANGELOG"]
EXAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/usage.md",
    "examples/demo.js",
    "fixtures/user.json",
]


@dataclass(frozen=True)
class ValueSpec:
    """Format of a generated value: a prefix followed by ``least`` to ``most`` random units."""

    is_secret: bool
    units: Sequence[str]
    least: int
    most: int
    contexts: Sequence[str]
    prefixes: Sequence[str] = ("",)
    paths: Sequence[str] = tuple(PATHS)


GENERAL_CONTEXTS = PROSE_CONTEXTS * 4 + SECRET_CONTEXTS + SETTING_CONTEXTS
VALUE_SPECS = (
    ValueSpec(True, BASE36, 16, 16, GENERAL_CONTEXTS, ["AKIA", "ASIA"]),
    ValueSpec(
        True, string.ascii_uppercase + "234567", 16, 16, GENERAL_CONTEXTS, ["AKIA"]
    ),
    ValueSpec(
        True,
        BASE62,
        24,
        48,
        GENERAL_CONTEXTS,
        ["ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza"],
    ),
    ValueSpec(True, BASE62 + "_-", 80, 240, GENERAL_CONTEXTS, ["eyJ"]),
    ValueSpec(
        True, BASE64 + "\n", 60, 400, PROSE_CONTEXTS, ["-----BEGIN PRIVATE KEY-----\n"]
    ),
    ValueSpec(True, HEX, 24, 64, SECRET_CONTEXTS),
    ValueSpec(True, HEX.upper(), 24, 64, SECRET_CONTEXTS),
    ValueSpec(True, BASE64, 16, 64, SECRET_CONTEXTS),
    ValueSpec(True, BASE62 + "!#$%*", 8, 20, SECRET_CONTEXTS),
    ValueSpec(True, BASE36.lower(), 12, 40, SECRET_CONTEXTS),
    ValueSpec(False, HEX, 16, 64, DIGEST_CONTEXTS + PROSE_CONTEXTS, paths=DIGEST_PATHS),
    ValueSpec(
        False,
        HEX.upper() + "-",
        16,
        64,
        DIGEST_CONTEXTS + PROSE_CONTEXTS,
        paths=DIGEST_PATHS,
    ),
    ValueSpec(False, BASE64, 16, 200, DIGEST_CONTEXTS, paths=DIGEST_PATHS),
    ValueSpec(
        False,
        BASE62,
        16,
        40,
        ['dummy_token = "@@"', "key: @@ # fake"],
        paths=EXAMPLE_PATHS,
    ),
    ValueSpec(
        False, string.digits, 8, 24, PROSE_CONTEXTS + DIGEST_CONTEXTS + SETTING_CONTEXTS
    ),
    ValueSpec(
        False,
        SYLLABLES,
        5,
        14,
        PROSE_CONTEXTS * 2 + SETTING_CONTEXTS,
        ["", "", "Th", "E"],
    ),
    ValueSpec(
        False, [syllable.upper() for syllable in SYLLABLES], 6, 14, PROSE_CONTEXTS
    ),
    ValueSpec(
        False,
        [word.title() for word in DICTIONARY],
        2,
        6,
        GENERAL_CONTEXTS,
        ["", "get"],
    ),
    ValueSpec(
        False,
        [sep + word for word in DICTIONARY for sep in "_-/."],
        2,
        7,
        GENERAL_CONTEXTS,
        ["my"],
    ),
    ValueSpec(
        False,
        ["_" + word.upper() for word in DICTIONARY],
        2,
        4,
        GENERAL_CONTEXTS,
        ["YOUR", "$ENV", "<"],
    ),
    ValueSpec(False, ["xxxx"], 2, 10, GENERAL_CONTEXTS, ["", "ghp_", "sk-"]),
    ValueSpec(
        False,
        ["XXXXXXXX", "00000000", "********", "--------"],
        1,
        3,
        GENERAL_CONTEXTS,
        ["", "AKIA"],
    ),
)

VALUE_SPEC_SCHEMA = """array<struct<is_secret: boolean, units: array<string>, least: int, most: int,
    contexts: array<string>, prefixes: array<string>, paths: array<string>>>"""


def generate_labelled_findings(
    spark: SparkSession, n_rows: int = 8800, seed: int = 0
) -> DataFrame:
    """Generate findings evenly across all specs, with the columns ``secret_scan.train`` expects."""
    spec_dicts = [{**asdict(spec), "units": list(spec.units)} for spec in VALUE_SPECS]
    spec = from_json(lit(json.dumps(spec_dicts)), VALUE_SPEC_SCHEMA)[
        col("id") % len(VALUE_SPECS)
    ]

    def random_int(upper_bound: Column, salt: Column) -> Column:
        return pmod(xxhash64(lit(seed), "id", salt), upper_bound).cast("int")

    def random_choice(field: str, salt: Column | None = None) -> Column:
        return spec[field][
            random_int(size(spec[field]), lit(field) if salt is None else salt)
        ]

    n_units = spec["least"] + random_int(
        spec["most"] - spec["least"] + 1, lit("length")
    )
    units = transform(sequence(lit(1), n_units), lambda i: random_choice("units", i))
    context = split(random_choice("contexts"), "@@", 2)
    noise_prefix = lit(NOISE_PREFIXES)[
        random_int(lit(len(NOISE_PREFIXES)), lit("unrelated"))
    ]
    return spark.range(n_rows).select(
        concat(random_choice("prefixes"), array_join(units, "")).alias("value"),
        concat(noise_prefix, context[0]).alias("before"),
        context[1].alias("after"),
        random_choice("paths").alias("path"),
        spec["is_secret"].alias("is_secret"),
    )
