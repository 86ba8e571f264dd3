import numpy as np

from ledgerlens.llm.hash_tables import HashTable, part_of


def test_every_value_is_found_and_nothing_else(tmp_path):
    """With more different values than one byte can number, and values of several columns."""
    pick = np.random.default_rng(1)
    hashes = np.unique(pick.integers(0, 2**64, 50_000, np.uint64))
    for width in (1, 3):
        table, values = HashTable(str(tmp_path), f"t{width}", 3), pick.zipf(1.3, (len(hashes), width)) % 5000
        owner = part_of(hashes, 3)
        for part in range(2):
            mine = np.flatnonzero(owner == part)
            order = table.write(part, hashes[mine], values[mine])
            assert (table.find(hashes[mine][order], owner[mine], width)[0] == np.arange(len(mine))).all()
        places, found = table.find(hashes, owner, width)
        assert (found[owner < 2] == values[owner < 2]).all() and (places[owner == 2] == -1).all() and not found[owner == 2].any()
        assert (table.find(hashes ^ np.uint64(1 << 40), part_of(hashes ^ np.uint64(1 << 40), 3), width)[0] == -1).all()
