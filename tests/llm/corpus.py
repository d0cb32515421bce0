"""Small test corpora. All text, including any personal data and credentials, is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import to_arrow_table, create_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "kept",
        "n_words",
        "failed_rules",
        "n_tokens",
        "ids",
        "decoded",
        "spans",
        "masked",
        "lines",
    ),
    *(
        "dropped",
        "n_lines",
        "cluster",
        "copy",
        "group",
        "matches",
        "score",
        "toxic",
        "fingerprint",
        "component_id",
    ),
    *("rank", "query_id", "shard", "_salt", "a.b `c`"),
)
FOOTER = "Subscribe to the made-up newsletter today"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu é ün".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents():
    """Return (id, text) pairs covering nulls, blanks, unusual whitespace, long texts, ties and duplicates."""
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "one",
            "one two three four",
            "a\xa0b c\x1cd\x85e \x00 f",
        ),
        *(
            "İ ẞ ǅ K 😀 é é 漢字かな ﷽",
            "it's we'll I'd <|endoftext|>  \n 12345 ▁ x",
            "### $$$ && || <> %%% " * 9,
        ),
        *(
            "spam " * 40,
            "same line\n" * 30,
            generate_text(1).upper(),
            "x" * 70_000,
            generate_text(2, 30_000),
            "7" * 9000,
        ),
        *(
            generate_text(3),
            generate_text(3),
            generate_text(3).title(),
            generate_text(4, 900),
            generate_text(4, 899),
            generate_text(5) + "\r\n",
        ),
        *(f"{generate_text(seed)}\n{FOOTER}" for seed in (6, 7)),
        f" {FOOTER.upper()}\t\r\n{generate_text(8)}\n{FOOTER}",
        FOOTER,
        f"{generate_text(9)} ada@mail.example.com, 10.0.0.7 and password=0a1b2c3d4e5f6a7b8c {generate_text(10)}\nAll rights reserved.",
    ]
    duplicate_id_docs = [
        (40, generate_text(11)),
        (40, generate_text(11)),
        (41, generate_text(12)),
        (41, f"{FOOTER}\n{generate_text(13)}"),
    ]
    null_id_docs = [
        (None, f"{generate_text(14)}\n{FOOTER}"),
        (None, generate_text(3)),
        (None, None),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_docs,
        *null_id_docs,
        (-(2**63), generate_text(15)),
        (2**63 - 1, generate_text(15)),
    ]


def make_document_rows(pairs):
    return [
        (doc_id, text, None, [None, "web", "books"][i % 3], text and len(text) or None)
        for i, (doc_id, text) in enumerate(pairs)
    ]


def make_documents_df(spark, pairs):
    return create_dataframe(spark, make_document_rows(pairs), SCHEMAS["documents"])


def write_corpus(directory, clashing=False, **tables):
    for name, schema in SCHEMAS.items():
        table = to_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        for extra_column in CONFLICTING_COLUMN_NAMES if clashing else ():
            if extra_column not in table.column_names:
                table = table.append_column(extra_column, [["extra"] * len(table)])
        pq.write_table(table, Path(directory, f"{name}.parquet"))
    return str(directory)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))
