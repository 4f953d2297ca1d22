"""Test that corrupt input is either parsed correctly or rejected. All corruption is synthetic."""

import json
import random
import tarfile

import pytest

from tests import brute_force
from tests.handmade import (
    EDGE_CASE_LINES,
    make_edge_case_audio,
    make_tar_bytes,
    make_wav_bytes,
)
from tests.support import assert_rows, collect_rows, create_df, group_by_key
from uttermill.functions.wav import UnreadableAudioError, parse_wav
from uttermill.operators.audio import probe_audio
from uttermill.sources.manifests import MANIFEST_FIELDS, parse_lines
from uttermill.sources.tar_shards import unpack_shards

MUTATION_CHARS = [*'{}[]",:\\/ \t\n\x0c\0019-+.eN#', ""]


def replace_byte(content, offset, value):
    return content[:offset] + bytes([value]) + content[offset + 1 :]


def test_wav_header_probe_matches_full_parse(spark):
    clip = make_wav_bytes([[0.5, -0.5]] * 6)
    truncated = (clip[:size] for size in range(len(clip)))
    mutated = (
        replace_byte(clip, offset, value)
        for offset in range(44)
        for value in (0, 1, 3, 24, 127, 255)
    )
    files = list(
        enumerate([*make_edge_case_audio(), *truncated, *mutated, clip + b"tail"])
    )
    expected = []
    for file_id, content in files:
        try:
            wav = parse_wav(content)
        except UnreadableAudioError as error:
            expected.append((file_id, None, None, str(error)))
            continue
        expected.append((file_id, wav.sample_rate, wav.frames, None))
        assert parse_wav(wav.as_pcm16()).samples().shape == wav.samples().shape
    probed_df = probe_audio(create_df(spark, "number int, wav_bytes binary", files))
    assert_rows(
        probed_df.select("number", "sample_rate", "frames", "problem"), expected
    )


@pytest.mark.parametrize("form", [tarfile.PAX_FORMAT, tarfile.GNU_FORMAT])
def test_unpacks_archive_members_preceding_corruption(spark, form):
    members = [
        ("a", b"1" * 512),
        ("dir", None),
        ("n" * 120, b"22"),
        ("a", b"3"),
        ("empty", b""),
    ]
    tar_bytes = make_tar_bytes(members, form)[:6000]
    header_offsets = [
        pos
        for pos in range(0, len(tar_bytes), 512)
        if tar_bytes[pos + 257 : pos + 262] == b"ustar"
    ]
    boundary_offsets = (
        pos + d for pos in range(512, len(tar_bytes), 512) for d in (-1, 0, 1)
    )
    archives = [
        tar_bytes[:size] for size in {*range(0, len(tar_bytes), 37), *boundary_offsets}
    ]
    archives += [
        replace_byte(tar_bytes, pos + d, ord("x"))
        for pos in header_offsets
        for d in (0, 130, 150, 400)
    ]

    shards_df = create_df(
        spark, "tar_path string, tar_bytes binary", [(a.hex(), a) for a in archives]
    )
    for archive_hex, rows in group_by_key(
        collect_rows(unpack_shards(shards_df)), "tar_path"
    ).items():
        *member_rows, status_row = rows
        actual = {
            row.member: row.wav_bytes for row in member_rows
        }, status_row.problem is not None
        assert actual == brute_force.read_tar(bytes.fromhex(archive_hex)), (
            len(archive_hex) // 2
        )


def parse_line_strictly(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        path, duration, *labels = map(
            json.loads(line, parse_constant=reject_constant).get, MANIFEST_FIELDS
        )
    except (ValueError, AttributeError):
        return None
    has_required_types = type(path) is str and type(duration) in (int, float)
    is_valid = has_required_types and all(
        label is None or type(label) is str for label in labels
    )
    return (path, float(duration), *labels) if is_valid else None


def test_manifest_validation_matches_strict_parser(spark):
    rng = random.Random(3)
    lines = set(EDGE_CASE_LINES)
    valid_line = r'{"audio_filepath": "a/b", "duration": 1.5e-1, "text": "न\t", "lang":null,"x":[{}]}'
    for _ in range(12_000):
        chars = list(valid_line)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(3)] = rng.choice(MUTATION_CHARS)
        lines.add("".join(chars))
    parsed_df = parse_lines(
        create_df(spark, "raw_line string", [(line,) for line in lines])
    )
    expected = [
        (line, *fields) for line in lines if (fields := parse_line_strictly(line))
    ]
    assert 500 < len(expected) < len(lines) / 2
    assert_rows(parsed_df.where("problem IS NULL").drop("problem"), expected)
