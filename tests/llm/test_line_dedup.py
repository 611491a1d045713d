"""Shared lines against a plain-Python reading of the rule."""

import re

from ordertrail.llm.line_dedup import drop_shared_lines

from .corpus import DOCS, rows


def _key(line):
    bare = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), bare)


def _expected(docs, least=10, documents=2):
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            if i is not None and len(_key(line)) >= least:
                holders.setdefault(_key(line), set()).add(i)
    gone = lambda i, line: (i is not None and len(holders.get(_key(line), ())) >= documents
                            and min(holders[_key(line)]) != i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(i, x)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


# Invented lines: case, white space and accents at the edge of the rule, repeated rows and ids.
DOCUMENTS = [
    (3, "A shared line here\nown line of three\nA shared line here"), (1, "  a SHARED line here\t\nshort\n"),
    (2, "short\nÉcole des lignes\n\u00a0padded by no-break space"), (4, "école des lignes\nÉcole des lignes \r"),
    (5, None), (6, ""), (7, "\n\n"), (8, "line only in eight\nline only in eight"), (9, "A shared line here"),
    (9, "A shared line here"), (9, "another row of nine\nshort"), (None, "A shared line here"), (10, "x" * 9 + "\n" + "é" * 10),
    (11, "é" * 10 + "\n" + "x" * 9), (12, "\n".join(f"numbered line {i % 50}" for i in range(3000))),
    (13, "numbered line 7\nİstanbul'da bir satır"), (14, "i̇stanbul'da bir satır\n\u2028padded by no-break space"),
]


def test_matches_plain_python(spark):
    docs = spark.createDataFrame(rows(DOCUMENTS), DOCS)
    for documents in (2, 3):
        got = drop_shared_lines(docs, min_documents=documents)
        assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
        found = sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()], key=repr)
        assert found == _expected(DOCUMENTS, documents=documents)


def test_empty_table_and_clashing_columns(spark):
    empty = drop_shared_lines(spark.createDataFrame([], DOCS))
    assert empty.count() == 0
    clashing = spark.createDataFrame([(1, "a long enough line", 5, "x"), (2, "a long enough line", 6, "y")],
                                     "doc_id long, text string, n_dropped long, key string")
    assert sorted((r.doc_id, r.n_dropped, r.key) for r in drop_shared_lines(clashing).collect()) == [(1, 0, "x"), (2, 1, "y")]
