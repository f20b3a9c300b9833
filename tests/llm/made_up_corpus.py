"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from placecast.sources.tables import create_local_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ta ke mi no su ra ko hi ya wa".split(),
    "bb": "sch und ber keit ung pf tz ein ach ver".split(),
    "cc": "ра бо ки ну ле да го ми ст ов".split(),
    "dd": "ції її ще жу фі ць юх єв зя чи".split(),
}
# Column names used by the operators, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row group slice rank amount offset key place fields size score spans lang_pred n_tokens n_words shard slot "
    "target weight positions position epoch document digest block words draw number vector cell class_id a.b `c"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def create_texts_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def create_documents_df(spark, rows):
    return create_local_df(spark, rows, DOCUMENTS_DDL)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents():
    """Return rows covering nulls in each column, blank and very long texts, unusual whitespace and duplicates."""
    duplicate_row = (8, generate_text(8, 60), "aa", "web")
    return [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \t\r\n\x0b\x0c", "bb", "web"),
        (4, "12 + 3 = 15 !!", "aa", ""),
        (
            5,
            f" no\xa0break\x1cgap\x00nul 🦊 {generate_text(5, 30, 'bb')}\n",
            "bb",
            None,
        ),
        (6, generate_text(6, 60_000), "aa", "books"),
        (7, "ta" * 100_000, None, "books"),
        duplicate_row,
        duplicate_row,
        (-9, duplicate_row[1], "aa", "Web"),
        (None, generate_text(10, 40, "cc"), "cc", "web"),
        (2**63 - 2, generate_text(11, 3), "aa", "web"),
    ]


def write_corpus(data_dir, documents, benchmark=(), embeddings=()):
    """Write the given row tuples as Parquet tables in ``data_dir`` and return its path."""
    str_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            documents,
            pa.schema(
                {
                    "doc_id": long_type,
                    "text": str_type,
                    "lang": str_type,
                    "source": str_type,
                }
            ),
        ),
        "benchmark": (benchmark, pa.schema({"item_id": long_type, "text": str_type})),
        "embeddings": (
            embeddings,
            pa.schema({"vec_id": long_type, "embedding": pa.list_(pa.float32())}),
        ),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
