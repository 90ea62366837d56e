import random
from collections import defaultdict

import duckdb

from recolake.definitions import load_definition
from recolake.llm.line_dedup import drop_common_lines
from recolake.llm.queries import common_line_report
from tests.llm.corpus import documents, random_text
from tests.support import assert_same_rows, rows


def test_keeps_common_line_only_in_document_with_highest_id(spark):
    texts = {
        None: "menü one",
        1: "own\n Menü ONE\r\nmenü one",
        2: "MENÜ ONE\nshort\nonly twice",
        3: "menü one\n\nmenü one\nshort",
        4: "short\nonly twice\nonly twice\n",
    }
    docs_df = documents(spark, [*texts.items(), (4, texts[4])])
    assert rows(
        drop_common_lines(docs_df, 8, 3), "doc_id", "n_lines", "n_dropped", "kept_text"
    ) == [
        (None, 1, 1, ""),
        (1, 3, 2, "own"),
        (2, 3, 0, texts[2]),
        (3, 4, 0, texts[3]),
        *[(4, 4, 0, texts[4])] * 2,
    ]


def test_dropped_lines_match_reference(spark):
    rng = random.Random(4)
    doc_ids_by_line = defaultdict(set)
    line_pool = [random_text(rng, 9)[: rng.randint(38, 42)] for _ in range(40)]
    transforms = [str, str, str.upper, " {}\t\r".format, "{}\xa0".format]
    docs = [
        (
            i,
            [
                rng.choice(transforms)(line)
                for line in rng.choices(line_pool, k=1 + i % 9)
            ],
        )
        for i in range(70)
    ]

    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalise(line)]
        return len(normalise(line)) < 40 or len(doc_ids) < 5 or doc_id == max(doc_ids)

    for doc_id, lines in docs:
        for line in lines:
            doc_ids_by_line[normalise(line)].add(doc_id)
    kept_lines = [
        [line for line in lines if should_keep(doc_id, line)] for doc_id, lines in docs
    ]
    result_df = drop_common_lines(
        documents(spark, [(i, "\n".join(lines)) for i, lines in docs])
    )
    assert rows(result_df, "doc_id", "n_lines", "n_dropped", "kept_text") == [
        (i, len(lines), len(lines) - len(kept_lines[i]), "\n".join(kept_lines[i]))
        for i, lines in docs
    ]
    assert 0 < sum(map(len, kept_lines)) < sum(len(lines) for _, lines in docs)


def test_report_matches_sql_definition(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(load_definition("common_line_report")).to_arrow_table()
    assert max(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(common_line_report(spark, sample_dir).toArrow(), expected)
