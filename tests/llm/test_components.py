import random

import pytest

from demandgrid.llm.components import connected_components
from demandgrid.sources.tables import create_local_dataframe
from tests.llm.corpus import reference_connected_components


@pytest.mark.parametrize("chain_length, broadcasts", [(300, True), (6, False)])
def test_chains_stars_and_self_loops_match_brute_force(
    spark, request, chain_length, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    chain = random.Random(0).sample(range(-150, 150), chain_length)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, i) for i in range(1_000, 2_000)),
        (900, 900),
    ] * 2
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "one long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )
