import random

from voltlake.llm import archive_fixity
from voltlake.llm.archive_fixity import audit_replicas, tree_depth

SCHEMA = "archive string, offset bigint, content string, digest string"


def made_records():
    rng = random.Random(4)
    rows = []
    for archive in ("a", "b", "c", None):
        offset = 0
        for i in range(300):
            rows.append((archive, offset, f"{archive} record {i}", "a clashing column"))
            offset += rng.choice([10, 3000, 70_000])
    return rows


def compare(original, replica):
    """The differences by plain comparison of sets of contents at each place."""
    left, right = {}, {}
    for side, rows in ((left, original), (right, replica)):
        for archive, offset, content, _ in rows:
            if offset is not None:
                side.setdefault((archive, offset), set()).add(content or "")
    found = {}
    for place in left.keys() | right.keys():
        a, b = left.get(place, set()), right.get(place, set())
        if a != b:
            found[place] = "missing" if not b - a else "added" if not a - b else "changed"
    return found


def audit(spark, original, replica):
    found = audit_replicas(spark.createDataFrame(original, SCHEMA), spark.createDataFrame(replica, SCHEMA)).collect()
    assert len({(r.archive, r.offset) for r in found}) == len(found)
    return {(r.archive, r.offset): r.damage for r in found}


def test_damage_is_located(spark):
    rows = made_records()
    # Deliberately corrupted copy: one changed, lost, new, emptied and repeated record, and one without a place.
    broken = [list(r) for r in rows]
    broken[5][2] = "bit rot"
    broken[700][2] = None
    del broken[1000]
    broken += [["a", 7, "new", None], broken[20], ["b", None, "nowhere", None], ["d", 10**12, "far away", None]]
    expected = compare(rows, broken)
    assert len(expected) == 5
    assert audit(spark, rows, broken) == expected


def test_equal_and_empty_replicas(spark):
    rows = made_records()
    assert audit(spark, rows, rows[::-1] + rows[:1]) == {}
    assert audit(spark, [], []) == {}
    assert set(audit(spark, rows[:3], []).values()) == {"missing"}


def test_depth_covers_the_longest_archive():
    for longest in (0, archive_fixity.LEAF_BYTES - 1, archive_fixity.LEAF_BYTES, 10**12):
        covered = archive_fixity.LEAF_BYTES * archive_fixity.FANOUT ** (tree_depth(longest) - 1)
        assert covered > longest
