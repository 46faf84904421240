import hashlib
from collections import Counter, defaultdict

from clicksieve.llm import queries
from clicksieve.llm.line_dedup import drop_shared_lines
from tests.llm import corpus


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 40 and doc_id is not None:
                ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            x
            for x in lines
            if len(ids_by_line[normalize(x)]) < 5
            or max(ids_by_line[normalize(x)]) == doc_id
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(retained)


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    shared = "s" * 39 + "😀"
    short = "t" * 39
    rare = "u" * 50
    accented = "é" * 45
    rows = [
        (n, f"{short}\n \t{shared.upper()}\r\nown {n}\n{shared}\n") for n in range(4)
    ]
    rows += [
        (9, f"{shared}\n{shared}"),
        (None, shared),
        (10, None),
        (11, ""),
        (3, "other text"),
    ]
    rows += [(n, f"{rare}\n{accented}") for n in (20, 21, 22, 23, 23)] + [
        (24, accented.upper())
    ]
    rows += [(5, "\n".join([shared, "stays"] * 30_000))]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    deduped_df = drop_shared_lines(docs)
    actual = deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()

    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter(map(tuple, actual)) == Counter(reference_line_dedup(rows))
    assert (0, f"{short}\nown 0\n", 5, 2) in actual and (
        9,
        f"{shared}\n{shared}",
        2,
        0,
    ) in actual
    assert drop_shared_lines(docs.limit(0)).collect() == []


def test_report_matches_reference_implementation(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_rows(medium_data, "documents")
    ]
    expected = [
        (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in reference_line_dedup(rows)
    ]
    assert sorted(queries.shared_line_report(spark, medium_data).collect()) == sorted(
        expected
    )
