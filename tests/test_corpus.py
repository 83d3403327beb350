"""Group graphs, manual choices and profile folders against plain Python."""

from collections import defaultdict

from routelens.common import read_table
from routelens.plans import corpus
from routelens.sources import profiles as P

EDGES = "profile_id string, group_name string, member_no int, member string, member_kind string"


def walk(edges, path, numbers):
    """All (member_nos, path, end_kind) from the last group of `path`."""
    for no, member, kind in edges[path[-1]]:
        if kind != "group":
            yield numbers + [no], path + [member], kind
        elif member in path:
            yield numbers + [no], path, "cycle"
        else:
            yield from walk(edges, path + [member], numbers + [no])


def test_group_walks_and_cycles(spark):
    rows = [
        ("p", "a", 1, "b", "group"), ("p", "a", 2, "n", "node"), ("p", "b", 1, "c", "group"), ("p", "b", 2, "x", "unknown"),
        ("p", "c", 1, "b", "group"), ("p", "c", 2, "n", "node"), ("p", "s", 1, "s", "group"), ("q", "b", 1, "n", "node"),
    ]
    edges = defaultdict(lambda: defaultdict(list))
    for profile, group, no, member, kind in rows:
        edges[profile][group].append((no, member, kind))
    want = {
        (p, g, tuple(nos), tuple(path), kind)
        for p, groups in edges.items() for g in list(groups) for nos, path, kind in walk(groups, [g], [])
    }
    members = spark.createDataFrame(rows, EDGES)
    got = corpus.group_walks(members).collect()
    assert len(got) == len(want)
    assert {(r.profile_id, r.start_group, tuple(r.member_nos), tuple(r.path), r.end_kind) for r in got} == want
    assert all(r.end_name == r.path[-1] and r.depth == len(r.path) - 1 for r in got)
    assert sorted(map(tuple, corpus.cyclic_groups(members).collect())) == [("p", "b"), ("p", "c"), ("p", "s")]


def test_deeply_nested_groups_reach_their_node(spark):
    rows = [("p", f"g{i}", 1, f"g{i + 1}", "group") for i in range(12)] + [("p", "g12", 1, "n", "node")]
    got = corpus.group_walks(spark.createDataFrame(rows, EDGES)).collect()
    assert sorted(r.depth for r in got) == list(range(1, 14))


def test_choice_timeline_follows_valid_choices(spark, data_dir):
    prof = corpus.loaded_profiles(spark, data_dir)
    select = {(r.profile_id, r.group_name) for r in P.groups(prof).where("type = 'select'").collect()}
    members = {(r.profile_id, r.group_name, r.member) for r in P.members(prof).collect()}
    chosen = defaultdict(dict)
    for r in read_table(spark, data_dir, "selector_log").collect():
        key = (r.profile_id, r.group_name)
        if key in select and (*key, r.member) in members:
            chosen[key][r.ts] = max(r.member, chosen[key].get(r.ts, ""), key=str.encode)
    want = set()
    for key, by_time in chosen.items():
        kept = []
        for ts in sorted(by_time):
            if not kept or kept[-1][1] != by_time[ts]:
                kept.append((ts, by_time[ts]))
        ends = [ts for ts, _ in kept[1:]] + [None]
        want |= {(*key, ts, end, member) for (ts, member), end in zip(kept, ends)}
    got = corpus.choice_timeline(spark, data_dir).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


def test_profile_folder_with_odd_names(spark, tmp_path):
    folder = tmp_path / "my [files] é+{1}*"
    # made-up profiles, one of them broken
    bodies = {"a b/é 1.yaml": "mode: rule\nproxies: []\n", "a b/deep/x+y%20.yaml": "mode: global\n", "broken.yaml": "mode: [", "empty.yaml": ""}
    for name, body in bodies.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, encoding="utf-8")
    got = {r.profile_id: (r.ok, r.mode) for r in corpus.load_profile_folder(spark, str(folder)).collect()}
    assert got == {
        "a b/é 1.yaml": (True, "rule"), "a b/deep/x+y%20.yaml": (True, "global"), "broken.yaml": (False, None), "empty.yaml": (False, None),
    }
