"""Fixity tests using synthetic, deliberately corrupted WARC archives."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql.functions import col

from fieldtally.llm.fixity import (
    MerkleTrees,
    audit_replicas,
    build_merkle_trees,
    find_damaged_records,
)
from tests.support import to_multiset


def record(record_no, block=None):
    block = random.Random(record_no).randbytes(300) if block is None else block
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:x:{record_no:03d}>\r\ncontent-length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_gzip_member(record_no, block=None):
    return gzip.compress(record(record_no, block), compresslevel=0, mtime=0)


def flip_bit(data, position):
    return data[:position] + bytes([data[position] ^ 1]) + data[position + 1 :]


def write_replicas(base_dir, replicas):
    for replica, files in replicas.items():
        (base_dir / replica / "sub dir").mkdir(parents=True)
        for name, parts in files.items():
            (base_dir / replica / name).write_bytes(b"".join(parts))
    return {replica: str(base_dir / replica) for replica in replicas}


MEMBERS = [make_gzip_member(number) for number in range(40)]
MEMBER_SIZE = len(MEMBERS[0])


def replace_members(replacements):
    return [replacements.get(index, original) for index, original in enumerate(MEMBERS)]


def test_locates_each_type_of_damage(spark, tmp_path):
    uncompressed = [record(record_no) for record_no in range(3)]
    shared_corruption = {30: flip_bit(MEMBERS[30], 99)}
    replicas = {
        "a": {
            "x.warc.gz": replace_members(
                shared_corruption | {0: flip_bit(MEMBERS[0], 0)}
            ),
            "sub dir/y.warc": uncompressed,
        },
        "b": {
            "x.warc.gz": replace_members(
                shared_corruption | {7: make_gzip_member(7, b"?" * 300), 39: b""}
            ),
            "sub dir/y.warc": uncompressed + [b"!"],
        },
        "c": {
            "x.warc.gz": replace_members(
                shared_corruption | {8: flip_bit(MEMBERS[8], 200), 39: MEMBERS[39][:-1]}
            )
        },
    }
    damaged_records = find_damaged_records(
        build_merkle_trees(
            spark, write_replicas(tmp_path, replicas), range_bytes=1000, fan_out=5
        )
    )
    assert to_multiset(damaged_records.drop("length", "target_uri")) == to_multiset(
        [
            ("x.warc.gz", 0, "a", "corrupt", "<urn:x:000>", "b"),
            ("x.warc.gz", 7 * MEMBER_SIZE, "b", "altered", "<urn:x:007>", "a"),
            ("x.warc.gz", 8 * MEMBER_SIZE, "c", "corrupt", "<urn:x:008>", "a"),
            *(
                ("x.warc.gz", 30 * MEMBER_SIZE, replica, "corrupt", None, None)
                for replica in "abc"
            ),
            ("x.warc.gz", 39 * MEMBER_SIZE, "b", "missing", "<urn:x:039>", "a"),
            ("x.warc.gz", 39 * MEMBER_SIZE, "c", "corrupt", "<urn:x:039>", "a"),
            *(
                (
                    "sub dir/y.warc",
                    n * len(uncompressed[0]),
                    "c",
                    "missing",
                    f"<urn:x:00{n}>",
                    "a",
                )
                for n in range(3)
            ),
            ("sub dir/y.warc", 3 * len(uncompressed[0]), "b", "corrupt", None, None),
        ]
    )


def test_two_conflicting_readable_replicas_are_disputed(spark, tmp_path):
    replicas = {
        "a": {"x.warc": [record(1, b"one")]},
        "b": {"x.warc": [record(1, b"two")]},
    }
    damaged_records = audit_replicas(spark, write_replicas(tmp_path, replicas)).select(
        "replica", "verdict", "repair_from"
    )
    assert to_multiset(damaged_records) == to_multiset(
        [("a", "disputed", None), ("b", "disputed", None)]
    )


def test_identical_replicas_match_reference_root_and_skip_leaf_comparison(
    spark, tmp_path
):
    parts = [
        make_gzip_member(1, b""),
        make_gzip_member(2, MEMBERS[0]),
        make_gzip_member(2, MEMBERS[0]),
        gzip.compress(record(3, b"x" * 9_000_000)),
    ]
    files = {"x.warc.gz": parts, "empty.warc": [], "notes.txt": [b"no archive"]}
    trees = build_merkle_trees(
        spark, write_replicas(tmp_path, {"a": files, "b": files})
    )

    offsets = [sum(map(len, parts[:index])) for index in range(len(parts))]
    leaves = (
        offset.to_bytes(8) + hashlib.sha256(b"\x00" + part).digest()
        for offset, part in zip(offsets, parts)
    )
    expected_root = hashlib.sha256(b"\x01" + b"".join(leaves)).hexdigest()
    assert to_multiset(trees.roots()) == to_multiset(
        [("a", "x.warc.gz", expected_root), ("b", "x.warc.gz", expected_root)]
    )

    mismatched_leaves = trees.levels[0].withColumn(
        "digest", col("replica").cast("binary")
    )
    assert (
        find_damaged_records(
            MerkleTrees(trees.replicas, [mismatched_leaves, *trees.levels[1:]])
        ).collect()
        == []
    )


def test_empty_replicas(spark, tmp_path):
    assert (
        audit_replicas(spark, write_replicas(tmp_path, {"a": {}, "b": {}})).collect()
        == []
    )
    with pytest.raises(ValueError):
        audit_replicas(spark, {})
