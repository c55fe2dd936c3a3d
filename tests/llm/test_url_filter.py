"""Test URL filtering and junk page detection. All URLs and pages are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.made_up import generate_text
from tickloom.llm.plans import URL_RULES
from tickloom.llm.url_filter import classify_urls, looks_like_junk

DEEP_PATH = "/x" * 3000
RULE_CASES = [
    ("https://a.com/", "a.com", "/", "com/", "allow"),
    ("https://a.com", "a.com", "", None, "allow"),
    (
        "http://M.Example.COM/en/A?b=/c#d",
        "m.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    (
        "http://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("ftp://net/es/1#x?y", "net", "/es/1", "net/es/", "block"),
    ("http://É.net/fr/a\nb://c", "É.net", "/fr/a\nb://c", "net/fr/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://a.net?/fr/", "a.net", "", None, "allow"),
    (f"http://deep.org{DEEP_PATH}", "deep.org", DEEP_PATH, None, "allow"),
    ("a.net/fr/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(
    spark, rows: list[tuple[int | None, str | None, bool | None]]
) -> DataFrame:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "junk": pa.bool_()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    colliding_cols = dict.fromkeys(
        ["host", "path", "rule", "shape", "template"], F.lit("extra")
    )
    return spark.createDataFrame(table).withColumns(colliding_cols)


def test_applies_longest_matching_rule_and_preserves_all_rows(spark):
    cases = [*enumerate(RULE_CASES), (0, RULE_CASES[0]), (None, RULE_CASES[2])]
    pages_df = make_pages_df(
        spark, [(page_id, case[0], None) for page_id, case in cases]
    )
    actual = (
        classify_urls(pages_df, URL_RULES, F.col("junk"))
        .drop("template", "purity")
        .collect()
    )
    expected = [(page_id, *case[1:]) for page_id, case in cases]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("routes", ["few_partitions", "large_corpus_routes"])
def test_junk_path_templates_are_blocked_per_host(request, spark, routes):
    request.getfixturevalue(routes)
    sections = ["news", "sport", "arts", "books", "food", "cars", "jobs", "maps"]
    labelled = [(f"a.org/{name}/{n}", n == 0) for name in sections for n in range(20)]
    labelled += [(f"a.org/tag/{'q' * n}", True) for n in range(1, 21)]
    labelled += [(f"a.org/s/{n:08}-9abc-4def", True) for n in range(20)]
    labelled += [("a.org/new/1", True), ("a.org/new/2", True)]
    labelled += [(f"b.org/tag/{n}", False) for n in range(30)]
    labelled += [(f"c.com/tag/{n}", True) for n in range(30)]
    expected = {
        "a.org/news/777": ("/*/*", "allow"),
        "a.org/sport/777": ("/*/*", "allow"),
        "a.org/tag/unseen": ("/tag/*", "block"),
        "a.org/s/ffffffff-1111-4def": ("/s/*", "block"),
        "a.org/new/3": ("/new/{n}", "allow"),
        "b.org/tag/777": ("/*/*", "allow"),
        "c.com/tag/777": ("/*/*", "allow"),
    }
    urls = [*labelled, *((url, None) for url in expected)]
    pages_df = make_pages_df(
        spark, [(n, f"https://{url}", junk) for n, (url, junk) in enumerate(urls)]
    )
    actual = {
        r.host + r.path: r
        for r in classify_urls(pages_df, URL_RULES, F.col("junk")).collect()
    }
    assert {
        url: (actual[url].template, actual[url].verdict) for url in expected
    } == expected
    assert actual["a.org/tag/unseen"].purity == pytest.approx((20 + 5 * 80 / 262) / 25)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(make_pages_df(spark, []), [], F.col("junk")).collect() == []


def test_flags_pages_with_few_letters_or_many_symbols_as_junk(spark):
    text = generate_text(0, 100)
    labels = {
        f"<p class='a'>{text}</p><script>{'{};' * 500}</script>": False,
        f"<p>{text.replace(' ', '### ')}</p>": True,
        f"<!-- {text} --><p>short</p>": True,
        None: None,
    }
    pages_df = spark.createDataFrame(pa.table({"html": list(labels)}))
    assert (
        dict(pages_df.select("html", looks_like_junk(F.col("html"))).collect())
        == labels
    )
