"""Shared passages, license texts and shards on small made-up tables."""

import random
from collections import Counter

from tickwise.llm import licenses, sharding
from tickwise.session import materialize, run_folder

from .samples import prose, table


def test_licenses():
    index = licenses.Index(licenses.templates())
    for name, text in licenses.templates().items():
        words = text.split()
        middle = len(words) // 2
        copy = "é before " + " ".join([*words[:middle], "inserted", *words[middle:]]) + " after"
        found = index.search(copy.encode())
        assert [x["license"] for x in found] == [name]
        assert copy[found[0]["start"]:].startswith(words[0].strip('"')) and copy[:found[0]["end"]].endswith(words[-1].strip('.,"'))
    assert index.search(prose(1, 500).encode()) == []


def test_license_names_and_versions():
    index = licenses.Index(licenses.templates())
    for text, names in {
        "Released under the BSD License.": ["bsd-notice"], "Licensed under CC BY-SA 4.0.": ["cc-by-sa-4.0-notice"],
        "This work is licensed under the GNU General Public License, version 2.": ["gpl-2.0-notice"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["lgpl-3.0-notice"],
        "Licensed under the Mozilla Public License 2.0": ["mpl-2.0-notice"], "Licensed under CC0 1.0": ["cc0-1.0-notice"],
        "Released under the Unlicense.": ["unlicense-notice"], "Licensed under the Apache License 2.0": ["apache-2.0-notice"],
        "Released under the Fantasy License.": [], "Licensed under the Apache License, Version 7.0.": [],
    }.items():
        assert [x["license"] for x in index.search(f"Some words. {text} More words.".encode())] == names, text


def test_shards_are_even_and_gapless(spark):
    records = materialize(sharding.in_slots(table(spark, [prose(i % 90, 5 + i % 70) for i in range(3000)]), 512), "test-records")
    sizes = sharding.slot_sizes(records)
    owner = sharding.assign(sizes, 8)
    rows = sharding.place(records, sharding.write_map(spark, run_folder(spark, "test-map"), 1, owner)).collect()
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    assert max(loads.values()) - min(loads.values()) <= 0.01 * max(loads.values())
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_a_new_shard_takes_slots_and_no_others_move():
    sizes = {slot: 100 + slot % 7 for slot in range(400)}
    owner = sharding.assign(sizes, 8)
    edited = sharding.rebalance(owner, sizes, 9)
    assert {edited[s] for s in sizes if edited[s] != owner[s]} == {8}
    loads = Counter()
    for slot, shard in edited.items():
        loads[shard] += sizes[slot]
    assert min(loads.values()) > 0.8 * max(loads.values())
