"""Merging of sorted capture runs, made up for this test, in key ranges."""

import random

import pytest

from tagflow.llm import tables, web_archive


@pytest.mark.parametrize("split_keys", [1, 3, 1 << 16])
def test_ranges_from_any_sample_of_keys_give_the_whole_index(spark, tmp_path, monkeypatch, split_keys):
    monkeypatch.setattr(web_archive, "SPLIT_KEYS", split_keys)
    r = random.Random(6)
    # Every third capture is of one URL.
    captures = [("org,hot)/" if i % 3 == 0 else f"org,site{r.randrange(500)})/", f"{i:014d}", f"a{i % 4}", str(i)) for i in range(9000)]
    runs = [web_archive.write_run(f"{tmp_path}/{k}", sorted(captures[k::4])) for k in range(4)]
    archives = spark.createDataFrame([(f"a{k}", run["run"], run["keys"]) for k, run in enumerate(runs)], "archive string, run string, keys array<string>")
    found = web_archive.merged_index(archives, tables.Stages(spark, "index-test")).collect()
    want, seen = [], {}
    for key, _, archive, offset in sorted(captures):
        seen[key] = seen.get(key, 0) + 1
        want.append((key, seen[key], archive, int(offset)))
    assert sorted(map(tuple, found)) == sorted(want)
