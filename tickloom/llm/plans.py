"""Query plans that apply the text operators to tables stored as ``<folder>/<name>.parquet``.

Each plan takes ``(spark, folder)``. When an operator outputs text or ids, its plan returns counts
and digests instead, which are easy to compare between runs. The SQL constants are equivalent
DuckDB queries used by the tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import decontaminate
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.packing import pack_mixture
from tickloom.llm.quality import QualityModel, grade_documents, train_quality
from tickloom.llm.simhash import find_near_duplicates
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.suffix_dedup import remove_earlier_seen
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokenizing import Encoder, resolve_tokenizer_path
from tickloom.llm.toxicity import score_toxicity, train_toxicity
from tickloom.llm.url_filter import Rule, classify_urls, looks_like_junk
from tickloom.runtime import new_run_folder
from tickloom.sources.files import escape_glob

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, WELL_WRITTEN, WELL_WRITTEN_AND_CIVIL = range(3)

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on the labelled documents in ``folder``."""
    well_written_grade = F.when(F.col("toxic") > 0, WELL_WRITTEN).otherwise(
        WELL_WRITTEN_AND_CIVIL
    )
    grade = F.when(F.col("quality") > 0, well_written_grade).when(
        F.col("quality") <= 0, JUNK
    )
    ratings = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return train_quality(read_table(spark, folder, "documents"), ratings)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences that preserve the source mix, using EOS id 0."""
    encoder = Encoder.load(
        docs.sparkSession, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return pack_mixture(docs, encoder, window=1024).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the ids for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(
        docs, train_toxicity(docs, labels.where(~held_out)), threshold=0.3
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and whether it is likelier well written than junk."""
    model = train_quality_model(spark, folder)
    return grade_documents(read_table(spark, folder, "documents"), model, WELL_WRITTEN)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL, scoring URL templates by which fetched pages look like junk."""
    return classify_urls(
        read_table(spark, folder, "pages"), URL_RULES, looks_like_junk(F.col("html"))
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


EXACT_COPIES_SQL = r"""
with stripped as (
    select doc_id, length(coalesce(text, '')) as size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id, first(doc_id) over (partition by content order by size desc, doc_id) as keep_id,
       count(*) over (partition by content) as group_size, keep_id = doc_id as kept,
       sha256(content) as text_sha256
from stripped
"""


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance <= 2)."""
    docs = read_table(spark, folder, "documents")
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word windows and return counts and a digest for each document."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=35
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
windows as (
    select *, count(*) over ahead = 35 as whole, string_agg(word, ' ') over ahead as content
    from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
),
judged as (select *, whole and count(*) over (partition by content) > 1 as repeats from windows),
kept as (
    select doc_id, place, word from judged
    qualify not bool_or(repeats) over (partition by doc_id order by place rows 34 preceding)
)
select doc_id, len(words) as n_words, len(words) - count(word) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place), '')) as kept_sha256
from split left join kept using (doc_id) group by doc_id, len(words)
"""


def earlier_seen_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte windows found in an earlier document and return counts and digests."""
    cleaned = remove_earlier_seen(read_table(spark, folder, "documents"), min_bytes=50)
    n_spans = F.size("spans").cast("long")
    digest = F.sha2("kept", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches.

    A match is 10 consecutive words of an item, or the whole item if it is shorter.
    """
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, items, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_LEAKS_SQL = r"""
with texts as (
    select true as is_item, item_id as id, text from benchmark
    union all select false, doc_id, text from documents
),
split as (
    select is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from texts
),
places as (
    select is_item, id, len(words) as size, generate_subscripts(words, 1) as place,
           unnest(words) as word
    from split
),
runs as (
    select *, list(word) over (
        partition by is_item, id order by place rows between current row and 9 following
    ) as run
    from places
),
windows as (select id, run from runs where is_item and len(run) = least(size, 10)),
hits as (
    select d.id, w.id::varchar as item, unnest(range(place, place + width)) as hit
    from runs d
    join (select distinct len(run) as width from windows) on width <= len(d.run)
    join windows w on w.run = d.run[:width]
    where not d.is_item
)
select id as doc_id, len(words) as n_words, count(distinct hit) as n_hit,
       count(distinct item) as n_items,
       sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256,
       count(hit) > 0 as contaminated
from split left join hits using (id) where not is_item group by id, len(words)
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read_table(spark, folder, "documents")).drop("ids")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to compressed token files, read them back and checksum the token ids."""
    encoder = Encoder.load(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)
    path = new_run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), encoder, path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
