"""A small test corpus covering edge cases. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ra ve tu sen dor é ñu 語 Ba Zo".split()
LONG_ID, REPEATED_ID, AMBIGUOUS_ID = 500, 600, 601
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count row rank hash chunk recipe kept keep_id score latent spans shared ids queue start "
    "fingerprint node component_id item_ids n_words key _salt a.b"
).split()


def generate_text(seed: int | str, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus_rows() -> list[tuple[int | None, str | None]]:
    passage = generate_text("passage", 60)
    line = generate_text("line", 20)
    article = generate_text("article", 400)
    words = article.split()
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            "one",
            "two words",
            "a\0b \0\0 c" * 20,
            "a\0b \0\0 c" * 20 + "\0",
        ),
        *(
            article,
            article,
            article.replace(" ", " \n"),
            article.upper(),
            f"{article} ",
        ),
        *(
            " ".join([*words[:pos], "edit", *words[pos + 1 :]])
            for pos in range(0, 400, 25)
        ),
        *(
            f"{generate_text(n, 30)} {passage}\n{generate_text(-n, 30)}"
            for n in range(1, 60)
        ),
        *(
            f"{generate_text(n % 40 + 100, n % 23)} {line} {generate_text(n % 7 + 200, n % 19)}"
            for n in range(200)
        ),
        *(" ".join(words[100 : 100 + size]) for size in (34, 35, 36)),
        *("spam " * 90, "spam " * 20, "x" * 3000, "y" + "x" * 50, "x" * 49),
        f"{generate_text('twice', 40)} between {generate_text('twice', 40)}",
        *(generate_text(n, 80) for n in range(300, 320)),
    ]
    rows = [(3 * index % 499 - 5, text) for index, text in enumerate(texts)]
    rows += [(LONG_ID, f"{generate_text('long', 90_000)} {passage}"), (2**62, article)]
    rows += [(REPEATED_ID, generate_text("repeated", 70))] * 2
    return [
        *rows,
        (AMBIGUOUS_ID, None),
        (AMBIGUOUS_ID, "later"),
        (None, generate_text(300, 80)),
    ]


def texts_by_id(rows: list[tuple[int | None, str | None]]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with skewed and null sources and conflicting column names."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "text": pa.array(texts, pa.string()),
        "doc_id": pa.array(ids, pa.int64()),
        "source": pa.array([get_source(doc_id or 0) for doc_id in ids], pa.string()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def get_source(doc_id: int) -> str | None:
    return ("web", "web", "books", "code", None)[doc_id % 5]


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_true_runs(flags: list[bool]) -> list[dict[str, int]]:
    """Return the half-open span of each maximal run of True values."""
    boundaries = [
        pos
        for pos, pair in enumerate(zip([False, *flags], [*flags, False]))
        if sum(pair) == 1
    ]
    return [
        {"start": start, "stop": stop}
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]
