"""Hash trees of replicas; the damage is made up for the test."""

from __future__ import annotations

from feedflow.llm.fixity import archive_index, differing_records, record_hashes

SCHEMA = "archive long, position long, record string"


def test_exactly_the_damaged_records_are_found(spark):
    rows = [(i // 400, i, f"record {i} " + "x" * (i % 7 * 900)) for i in range(1200)] + [(None, None, None), (0, 3, "")]
    ours = spark.createDataFrame(rows, SCHEMA)
    index = archive_index(ours).cache()
    offsets, at = {(-1, None): 0}, {0: 0, 1: 0, 2: 0}
    for archive, position, text in rows[:1200]:
        offsets[archive, position] = at[archive]
        at[archive] += len(text)
    assert {(r.archive, r.position): r.offset for r in index.collect()} == offsets

    damage = {5: None, 6: "longer " * 900, 700: None, 701: "", 1100: rows[1100][2].replace("r", "R")}
    theirs = [(a, i, damage.get(i, text)) for a, i, text in rows if damage.get(i, text) is not None or i is None]
    theirs = spark.createDataFrame([*theirs, (9, 0, "new"), (1, 5000, "new")], SCHEMA)
    ours, theirs = record_hashes(ours, index), record_hashes(theirs, index)
    found = {(r.archive, r.position, r.offset, r.problem) for r in differing_records(ours, theirs).collect()}
    wanted = {(i // 400, i, offsets[i // 400, i], "missing" if text is None else "changed") for i, text in damage.items()}
    assert found == wanted | {(9, 0, 0, "added"), (1, 5000, 0, "added")}
    assert differing_records(ours, ours).count() == 0
    assert differing_records(ours.limit(0), ours.limit(0)).count() == 0
