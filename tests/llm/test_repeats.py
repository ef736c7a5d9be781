import hashlib
import random

from made_up import prose
from kestrel.llm.contamination import drop_contaminated, find_contamination
from kestrel.llm.repeated_lines import drop_repeated_lines
from kestrel.llm.repeated_spans import remove_repeated_spans


def test_spans_stay_in_their_first_document_only(documents):
    passage, rows = prose(9, 40), []
    rows += [(5, f"alpha {passage} beta"), (2, f"{prose(1, 30)} {passage}"), (7, passage), (8, prose(9, 12)), (9, None), (None, passage), (10, "")]
    found = {r.doc_id: r for r in remove_repeated_spans(documents(rows)).collect()}
    assert {k: (r.n_words, r.n_removed) for k, r in found.items()} == {
        5: (42, 40), 2: (70, 0), 7: (40, 40), 8: (12, 0), 9: (0, 0), None: (40, 0), 10: (0, 0)}
    assert found[5].text == "alpha beta"
    assert found[5].kept_sha256 == hashlib.sha256(b"alpha beta").hexdigest()


def test_repeated_rows_do_not_cut_each_other(documents):
    found = remove_repeated_spans(documents([(1, prose(2, 30)), (1, prose(2, 30))]))
    assert [r.n_removed for r in found.collect()] == [0, 0]


def test_benchmark_windows_mark_words(documents):
    item = "One, two THREE four five six seven eight nine ten eleven"
    bench = documents([(1, item), (2, "short item"), (3, None), (4, "...")], "item_id bigint, text string")
    rows = [(1, f"zero {item.lower()} twelve"), (2, "a Short... item!"), (3, item[:20]), (4, None), (None, "clean")]
    for block_size in (100, 1):
        found = {r.doc_id: r for r in find_contamination(documents(rows), bench, block_size=block_size).collect()}
        assert {k: (r.n_words, r.n_hit, r.n_items) for k, r in found.items()} == {
            1: (13, 11, 1), 2: (3, 2, 1), 3: (4, 0, 0), 4: (0, 0, 0), None: (1, 0, 0)}
        assert found[1].items_sha256 == hashlib.sha256(b"1").hexdigest()
        kept = drop_contaminated(documents(rows), bench, block_size=block_size)
        assert {r.doc_id for r in kept.collect()} == {3, 4, None}


def test_later_passages_of_lines_go(spark):
    notice = "first line\n second line\nthird line"
    rows = [
        (1, f"intro\n{notice}\nend", "x", 9), (2, f"other\n\n{notice}", "x", 9), (3, notice, "x", 9), (4, "first line\nsecond line", "x", 9),
        (5, None, "x", 9), (6, "", "x", 9), (None, notice, "x", 9),
    ]
    # Column names that the operator might use itself.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, repeats string, n_chars bigint")
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {
        1: (rows[0][1], 9), 2: ("other\n", 6), 4: (rows[3][1], 9), 5: (None, 9), 6: ("", 9), None: (notice, 9)}


def without_later_copies(rows, window=3):
    """The texts left, from a plain search over all lines in order."""
    first, out = {}, {}
    for key, text in sorted(rows):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line]
        cut, stays = set(), set()
        for at in range(len(filled) - window + 1):
            own = filled[at:at + window]
            home, place = first.setdefault(tuple(lines[i] for i in own), (key, own))
            if place is not own:
                cut.update(own)
                stays.update(place if home == key else ())
        left = [line for i, line in enumerate(lines) if i not in cut - stays]
        if not cut - stays or any(left):
            out[key] = "\n".join(left)
    return out


def test_first_copies_of_lines_stay(documents):
    rows = [(1, "x\nx\nx\nx"), (2, "a\nb\na\nb\na\nb\nend")]
    assert {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()} == {1: "x\nx\nx", 2: "a\nb\na\nb\nend"}
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "d", ""], k=rng.randint(0, 14)))) for i in range(150)]
    assert {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()} == without_later_copies(rows)


def test_empty_tables(documents):
    none = documents([])
    bench = documents([], "item_id bigint, text string")
    assert remove_repeated_spans(none).count() == drop_repeated_lines(none).count() == find_contamination(none, bench).count() == 0
    assert drop_contaminated(documents([(1, "kept")]), bench).count() == 1
