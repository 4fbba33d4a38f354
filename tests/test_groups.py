"""Groups of linked rows against plain searches, also along chains and around hubs."""

import random

import pytest

from postlab.operators import groups, ordering


def plain_groups(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        queue = [start] if start not in found else []
        while queue:
            node = queue.pop()
            if node not in found:
                found[node] = start
                queue += near[node]
    return found


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(400)],
    [(i * 37 % 401, (i + 1) * 37 % 401) for i in range(400)],
    [(7, i) for i in range(300)] + [(1000 + i, 2000 - i) for i in range(50)],
    [(random.Random(i).randrange(300), random.Random(-i - 1).randrange(300)) for i in range(180)],
    [(-5, -5), (-5, 3), (3, -5)],
    [],
])
def test_linked_groups_match_a_plain_search(spark, links):
    got = groups.linked_groups(spark.createDataFrame(links, "one long, other long")).collect()
    assert {r["id"]: r["group_id"] for r in got} == plain_groups([x for x in links if x[0] != x[1]])


def test_copies_share_a_side_through_chains_of_ids_and_texts(spark):
    # made-up posts: ids 1 to 60 form one chain in which neighbours share a text or an id
    rows = [(i // 2 + 1, f"{'RT @some_one: ' if i % 3 else ''}text  {(i + 1) // 2}".upper()) for i in range(120)]
    rows += [(900, ""), (901, " "), (902, "RT @x: "), (903, "alone")]
    posts = spark.createDataFrame(rows, "ids long, text string")
    got = ordering.weighted_split(groups.copy_groups(posts), key="group_id").collect()
    assert len(got) == len(rows)
    assert {r["ids"]: r["group_id"] for r in got} == {**{i: 1 for i in range(1, 61)}, **{i: i for i in range(900, 904)}}
    assert len({r["split"] for r in got if r["ids"] < 900}) == 1
