"""Path and subtree aggregates match a reference traversal for any tree shape."""

import random

import pytest

from tests.fleets import ago, make_remote_backup
from tests.support import simulate_large_tables, index_by_key
from volkeeper.operators.forest import LINK_COLUMNS, Forest
from volkeeper.sources.fleet import Tables

NUM_NODES = 400
PARENT_GENERATORS = {
    "path": lambda rng, n: n - 1,
    "star": lambda rng, n: 0,
    "bushy": lambda rng, n: rng.choice(
        [n - 1, n - 2, n // 2, rng.randrange(NUM_NODES + 20)]
    ),
}


@pytest.mark.parametrize(
    ("shape", "volumes", "slice_rows"),
    [
        ("path", 1, 10_000),
        ("path", 1, 40),
        ("path", 99, 40),
        ("star", 99, 40),
        ("bushy", 3, 40),
    ],
)
def test_path_and_subtree_aggregates(spark, fleet, shape, volumes, slice_rows):
    rng = random.Random(0)
    parents = [PARENT_GENERATORS[shape](rng, n) for n in range(NUM_NODES)]
    sizes = [rng.randrange(100) for _ in range(NUM_NODES)]
    labels = [
        rng.choice([None, None, f"m{rng.randrange(999)}"]) for _ in range(NUM_NODES)
    ]
    rows = [
        make_remote_backup(
            f"b{n}",
            parent_id=f"b{parents[n]}",
            volume_id=f"v{rng.randrange(volumes)}",
            size_gb=sizes[n],
            status=labels[n],
            created_at=ago(hours=NUM_NODES - n),
        )
        for n in range(NUM_NODES)
    ]
    paths = []
    for n in range(NUM_NODES):
        paths.append([n, *(paths[parents[n]] if 0 <= parents[n] < n else [])])
    subtree_depths = [
        {path[0]: path.index(n) for path in paths if n in path}
        for n in range(NUM_NODES)
    ]

    remote_df = Tables(spark, fleet(remote_backups=rows)).remote
    backups_df = remote_df.selectExpr(
        *LINK_COLUMNS, "bigint(size_gb) AS gb", "status AS mark"
    )
    with simulate_large_tables(spark, slice_rows):
        forest = Forest(remote_df)
        paths_df = forest.ancestors(backups_df, ["gb"])
        path_stats = index_by_key(paths_df, "backup_id", "root_id", "depth", "path_gb")
        subtrees_df = forest.descendants(backups_df, sums=["gb"], least=["mark"])
        subtree_stats = index_by_key(
            subtrees_df, "backup_id", "children", "height", "subtree_gb", "subtree_mark"
        )

    for n, path in enumerate(paths):
        assert path_stats[f"b{n}"] == (
            f"b{path[-1]}",
            len(path) - 1,
            sum(sizes[m] for m in path),
        )
        assert subtree_stats[f"b{n}"] == (
            list(subtree_depths[n].values()).count(1),
            max(subtree_depths[n].values()),
            sum(sizes[m] for m in subtree_depths[n]),
            min((labels[m] for m in subtree_depths[n] if labels[m]), default=None),
        )
