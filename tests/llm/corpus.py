"""Small test corpora in synthetic languages, covering edge cases that are rare in real data."""

import random
from collections import Counter, namedtuple

import pyarrow as pa
from pyspark.sql.functions import lit

Doc = namedtuple("Doc", "doc_id text lang source", defaults=("plain", "web"))

# Each synthetic language's stop words, and the syllables used to generate its other words.
LANGUAGES = {
    "plain": (
        "the of and to is in it".split(),
        "th er on an re ing ed st ly ble".split(),
    ),
    "north": ("ik zu det och på vi ej".split(), "kj sk ø å gv rk uu vä ök ts".split()),
    "east": ("и не на он мы то да".split(), "ра ско ви ло ни ж ще ку пы ть".split()),
}

# Names that operators use for output or intermediate columns, plus names that need escaping.
COLLIDING_COLUMN_NAMES = [
    *"row found key rank size shard slot point order bucket fingerprint least copies target stratum liking".split(),
    *"n_tokens secrets masked blocks spans kept_text n_words kept Score lang_pred length offset number count".split(),
    *["_salt", "a.b", "back`tick"],
]

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed, num_words, lang="plain"):
    rng, (stop_words, syllables) = random.Random(seed), LANGUAGES[lang]

    def generate_word():
        return (
            rng.choice(stop_words)
            if rng.random() < 0.4
            else "".join(rng.choices(syllables, k=4))
        )

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", ".", ".\n"])
        for _ in range(num_words)
    )


def make_edge_case_rows():
    passage = generate_text("passage", 60)
    duplicate_text = generate_text("copied", 700)
    long_text = generate_text("long", 90_000)
    rows = [
        Doc(n, generate_text(n, 30 + 9 * n, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*LANGUAGES] * 12)
    ]
    rows += [Doc(100 + n, duplicate_text, source="hot") for n in range(25)]
    rows += [Doc(130 + n, f"{duplicate_text} ending {n}") for n in range(5)]
    rows += [
        Doc(
            140 + n,
            f"{generate_text(-n - 1, 41 * n)} {passage} {generate_text(-n - 50, 20)}",
        )
        for n in range(4)
    ]
    rows += [
        Doc(150, long_text),
        Doc(151, f"{generate_text('start', 31)} {long_text[200_000:]}"),
        Doc(152, "x" * 20_000),
    ]
    rows += [
        Doc(160, None),
        Doc(161, ""),
        Doc(162, " \t\n\v\f\r "),
        Doc(163, "one"),
        Doc(164, "12 345 !?"),
    ]
    rows += [
        Doc(
            165,
            "ÉCOLE École 東京　😀 a\x00b\x1fc\x85 <|endoftext|> it's  \n\n 'll \r\n",
        )
    ]
    rows += [
        Doc(166, "again " * 400),
        Doc(167, "again\n" * 300),
        Doc(168, duplicate_text.upper().replace(" ", "\t ")),
    ]
    rows += [Doc(170, generate_text("twice", 80))] * 2 + [
        Doc(171, generate_text("this", 50)),
        Doc(171, passage),
    ]
    rows += [
        Doc(None, duplicate_text),
        Doc(None, generate_text("unnamed", 40)),
        Doc(None, None, None, None),
    ]
    rows += [
        Doc(-(2**40), generate_text("least", 90), None, None),
        Doc(2**52, generate_text("least", 70), source=""),
    ]
    random.Random(0).shuffle(rows)
    return rows


def to_arrow_table(rows):
    records = [
        {**row._asdict(), "n_chars": None if row.text is None else len(row.text)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, _SCHEMA)


def create_documents_df(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows))


def with_colliding_columns(docs_df):
    return docs_df.select(
        "*", *(lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def collect_and_assert_input_preserved(result_df, input_rows, added_columns):
    """Collect a result built on ``with_colliding_columns`` and assert that input rows and other columns are intact."""
    passthrough_columns = [
        name for name in COLLIDING_COLUMN_NAMES if name.lower() not in added_columns
    ]
    assert result_df.columns == [*_SCHEMA.names, *passthrough_columns, *added_columns]
    result_rows = [row.asDict() for row in result_df.collect()]
    assert {row[name] for row in result_rows for name in passthrough_columns} == {
        "mine"
    }
    assert Counter(
        Doc(*(row[name] for name in Doc._fields)) for row in result_rows
    ) == Counter(input_rows)
    return result_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
