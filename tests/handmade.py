"""A small test corpus of edge cases. All text, audio and data corruption in it are synthetic."""

import io
import math
import random
import struct
import tarfile
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uttermill.sources.tables import SCHEMAS

PITCHES = {symbol: 300.0 + 150 * index for index, symbol in enumerate("abcdeकखगा ")}
SPECIAL_CHARS_NAME = "../é 50%:[x]"
FIXED_TABLES = (
    "vocab_pieces",
    "mixture_sources",
    "source_registry",
    "checkpoints",
    "tone_model",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    " padded ",
    "a\tb\r\nc",
    "no\u00a0break",
    "zero\u200bwidth",
    'say "a", \\ b',
    "é e\u0301",
    "😀 𝒜a😀",
    "aaaaa aaaa",
    "▁a a▁b",
    "<unk> a",
    "line\u2028sep\x85end",
    "AB ab",
]
EDGE_CASE_DURATIONS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    0.0001,
    0.0999,
    0.1,
    2.186,
    2.1861,
    16.7,
    20.0,
    20.0001,
    30.0,
    30.0001,
    4500.0,
]
VALID_LINE_TEMPLATE = (
    '{"audio_filepath": "%s", "duration": %s, "text": "%s", "lang": "en"}'
)
EDGE_CASE_LINES = [
    "",
    " \t",
    "\r",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "plain words",
    '{"audio_filepath": "x", "d',
    "[" + VALID_LINE_TEMPLATE % ("listed", 1, "a") + "]",
    VALID_LINE_TEMPLATE % ("glued", 1, "a") * 2,
    VALID_LINE_TEMPLATE % ("comma", 1, "a")
    + ","
    + VALID_LINE_TEMPLATE % ("comma", 1, "a"),
    VALID_LINE_TEMPLATE % ("closed", 1, "a") + "]}",
    VALID_LINE_TEMPLATE % ("trailing", 1, "a") + " x",
    "  " + VALID_LINE_TEMPLATE % ("spaced", 1, "a") + " \r",
    *(
        VALID_LINE_TEMPLATE % (f"number {n}", value, "a")
        for n, value in enumerate(
            [
                "NaN",
                "Infinity",
                '"1.5"',
                "true",
                "null",
                "0",
                "-2.5",
                "1e2",
                "01",
                "1.",
                "[1]",
                "12",
            ]
        )
    ),
    VALID_LINE_TEMPLATE % ("escapes", 1, r"\u0928\ud83d\ude00\n\"\\"),
    VALID_LINE_TEMPLATE % ("raw tab", 1, "a\tb"),
    "{'audio_filepath': 'quotes', 'duration': 1}",
    '{"audio_filepath": "dangling", "duration": 1,}',
    '{"audio_filepath": 5, "duration": 1}',
    '{"audio_filepath": "typed", "duration": 1, "text": 5}',
    '{"audio_filepath": "typed", "duration": 1, "lang": {"a": "b"}}',
    '{"audio_filepath": "inner nan", "duration": 1, "other": [NaN]}',
    '{"lang": null, "seal": [1], "corrupt": 2, "duration": 0.5, "audio_filepath": "extra"}',
    '{"Audio_Filepath": "case", "duration": 1}',
    '{"audio_filepath": "", "duration": 1, "text": "", "lang": "EN"}',
]


def make_wav_bytes(
    samples, rate=16000, bits=16, coding="pcm", chunks=b"", extensible=False
):
    """Encode mono or (frames, channels) samples as WAV, inserting ``chunks`` before the data."""
    samples = np.asarray(samples, dtype=float)
    channels = 1 if samples.ndim == 1 else samples.shape[1]
    if coding == "float":
        data = samples.astype(f"<f{bits // 8}").tobytes()
    else:
        scale = 2 ** (bits - 1)
        quantized = np.clip(
            np.rint(samples.ravel() * scale), -scale, scale - 1
        ) + 128 * (bits == 8)
        data = (
            quantized.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : bits // 8]
            .tobytes()
        )
    format_tag = 3 if coding == "float" else 1
    block_align = channels * bits // 8
    fmt_chunk = struct.pack(
        "<HIIHH", channels, rate, rate * block_align, block_align, bits
    )
    if extensible:
        fmt_chunk = (
            b"\xfe\xff" + fmt_chunk + struct.pack("<HHIH14x", 22, bits, 0, format_tag)
        )
    else:
        fmt_chunk = struct.pack("<H", format_tag) + fmt_chunk
    body = b"WAVEfmt " + struct.pack("<I", len(fmt_chunk)) + fmt_chunk + chunks
    body += b"data" + struct.pack("<I", len(data)) + data
    return b"RIFF" + struct.pack("<I", len(body)) + body


def make_tone(freq_hz, seconds, rate=16000, amplitude=0.3):
    return amplitude * np.sin(
        2 * np.pi * freq_hz * np.arange(round(seconds * rate)) / rate
    )


def synthesize_speech(text, rate=16000):
    """Encode each supported character as two frames of its tone followed by a silent frame."""
    symbols = (symbol for symbol in text or "" if symbol in PITCHES)
    segments = [
        np.pad(make_tone(PITCHES[symbol], 0.08, rate), (0, rate // 25))
        for symbol in symbols
    ]
    return np.concatenate([*segments, np.zeros(37)])


def make_edge_case_audio():
    noise = np.random.default_rng(0).uniform(-1, 1, 3000)
    return [
        None,
        b"",
        b"not audio at all",
        b"RIFF\x04\0\0\0WAVE",
        make_wav_bytes(synthesize_speech("ab"))[:-10],
        make_wav_bytes([0.1], rate=0),
        make_wav_bytes([]),
        make_wav_bytes([], 8000),
        make_wav_bytes([0.5]),
        make_wav_bytes(np.zeros(1628)),
        make_wav_bytes(noise),
        make_wav_bytes(np.sign(noise), 48000),
        make_wav_bytes(synthesize_speech("ab", 8000), 8000, bits=8),
        make_wav_bytes(synthesize_speech("c a", 22050), 22050, bits=24),
        make_wav_bytes(synthesize_speech("de", 44100), 44100, bits=32),
        make_wav_bytes(noise, 11025),
        make_wav_bytes(5 * synthesize_speech("ea"), coding="float", bits=32),
        make_wav_bytes(
            synthesize_speech("bd"), coding="float", bits=64, extensible=True
        ),
        make_wav_bytes(
            np.column_stack([synthesize_speech("abc"), 0.5 * synthesize_speech("cde")])
        ),
        make_wav_bytes(synthesize_speech("dab"), chunks=b"LIST\x05\0\0\0data!\0"),
    ]


def make_tar_bytes(members, tar_format=tarfile.PAX_FORMAT):
    """Build a tar archive from ``(name, data)`` pairs, adding a directory where data is None."""
    buffer = io.BytesIO()
    with tarfile.open(
        fileobj=buffer, mode="w", format=tar_format, encoding="utf-8"
    ) as archive:
        for name, data in members:
            header = tarfile.TarInfo(name)
            header.type = tarfile.DIRTYPE if data is None else tarfile.REGTYPE
            header.size = len(data or b"")
            archive.addfile(header, io.BytesIO(data or b""))
    return buffer.getvalue()


def make_timestamp(hours):
    return datetime(2026, 3, 1, 0, 0, 0, 123457) + timedelta(hours=hours)


def write_table(path, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class _CorpusBuilder:
    def __init__(self):
        self.random = random.Random(7)
        self.tables = {name: [] for name in SCHEMAS}
        self._last_id = -40

    def text(self, lang, n_words):
        alphabet = "कखगा" if lang == "hi" else "abcde"
        word_lengths = self.random.choices([1, 2, 3, 4], k=n_words)
        return " ".join(
            "".join(self.random.choices(alphabet, k=length)) for length in word_lengths
        )

    def utterance(self, dataset, split, path, duration, text, lang, shard_id=None):
        self._last_id += self.random.choice([1] * 30 + [2, 1000, 2**52])
        row = (self._last_id, dataset, split, shard_id, path, duration, text, lang)
        self.tables["utterances"].append(row)

    def add_plain_corpora(self):
        for i in range(1500):
            dataset = self.random.choice(
                ["big"] * 4 + ["medium", "unweighted", "", SPECIAL_CHARS_NAME]
            )
            lang = self.random.choice(["hi"] * 10 + ["en"] * 6 + ["HI", "mr", "", None])
            use_edge_text = self.random.random() < 0.15
            use_edge_duration = self.random.random() < 0.15
            self.utterance(
                dataset,
                self.random.choice(["train"] * 12 + ["valid"] * 2 + ["test"]),
                f"{i % 1400:06d}.wav",
                (
                    self.random.choice(EDGE_CASE_DURATIONS)
                    if use_edge_duration
                    else i * 173 % 2100 / 100
                ),
                (
                    self.random.choice(EDGE_CASE_TEXTS)
                    if use_edge_text
                    else self.text(lang, i % 9 + 1)
                ),
                lang,
                (
                    self.random.choice([0] * 5 + [1, 2, 3, 9])
                    if dataset in ("big", "")
                    else None
                ),
            )
        self.utterance("single", "train", "only.wav", 1.0, "a", "en")
        self.utterance(
            "big", "valid", "long.wav", 99.0, " ".join(map(str, range(200))), "en"
        )
        self.utterance("wordless", "valid", "mute.wav", None, None, "xx")

    def add_loose_audio(self):
        def add_audio_file(dataset, path, content, text, lang, splits, duration=0.5):
            self.tables["audio_files"].append(
                (path, dataset, make_timestamp(1), content)
            )
            for split in splits:
                self.utterance(dataset, split, path, duration, text, lang)

        for i in range(90):
            lang = ["hi", "en"][i % 2]
            text, split = self.text(lang, 2), "valid" if i % 3 == 0 else "train"
            clip = make_wav_bytes(synthesize_speech(text))
            add_audio_file(
                f"loose_{lang}", f"/{lang}/{i}.wav", clip, text, lang, [split]
            )
        for i, content in enumerate(make_edge_case_audio()):
            text = EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)]
            add_audio_file(
                SPECIAL_CHARS_NAME,
                f"/odd/{i}.wav",
                content,
                text,
                "en",
                ["train", "valid"] * 2,
            )
        clip = make_wav_bytes(synthesize_speech("a"))
        add_audio_file(
            "loose_en", "/en/other-language.wav", clip, "a", "mr", ["train", "valid"]
        )
        add_audio_file(
            "loose_en", "/en/untimed.wav", clip, "a", "en", ["train", "valid"], math.nan
        )
        add_audio_file("loose_en", "/en/exact.wav", clip, "a", "en", ["train"], 0.1223)
        add_audio_file("loose_en", "/EN/1.wav", clip, "a", "en", [])
        add_audio_file("loose_en", "/en/stale-and-null.wav", None, "a", "en", [])
        self.utterance("loose_en", "valid", "/en/lost.wav", 1.0, "a", "en")

    def add_archives(self):
        clips = [
            (f"{i}.wav", make_wav_bytes(synthesize_speech("abcde"[i:])))
            for i in range(4)
        ]
        valid_tar = make_tar_bytes(clips)
        second_header = 512 + math.ceil(len(clips[0][1]) / 512) * 512
        edge_case_members = [
            ("folder", None),
            ("ü" * 90 + ".wav", clips[0][1]),
            ("0.wav", b"first"),
            *clips,
        ]
        archives = [
            valid_tar,
            make_tar_bytes(edge_case_members),
            make_tar_bytes(edge_case_members, tarfile.GNU_FORMAT),
            make_tar_bytes([]),
            b"",
            valid_tar[: second_header + 600],
            valid_tar[: second_header + 100],
            valid_tar[:second_header],
            valid_tar[: second_header - 1],
            b"x" * 2000,
            valid_tar[:second_header] + b"x" * 512 + valid_tar[second_header + 512 :],
            None,
            valid_tar,
        ]
        for dataset in ("tarred_a", "tarred_b"):
            for shard_id, content in enumerate(archives):
                if content is not None:
                    path = f"/{dataset}/audio_{shard_id}.tar"
                    self.tables["tar_shards"].append((path, dataset, shard_id, content))
                referenced_names = (
                    ["0.wav", "1.wav", "1.wav", "2.wav", edge_case_members[1][0]]
                    if shard_id < 12
                    else []
                )
                for name, duration in zip(
                    referenced_names, [0.5, 20.0, 25.0, math.nan, 0.1]
                ):
                    self.utterance(
                        dataset, "train", name, duration, "abcde", "en", shard_id
                    )

    def add_source_clips(self):
        self.tables["source_registry"] = [
            ("voices", "hindi", "train", "train", "hi"),
            ("voices", "hindi", "valid", "dev", "hi"),
            ("accents", None, "train", "test", "en"),
            ("accents", None, "valid", "test", "en"),
            ("accents", "none", "valid", "test", "mr"),
        ]
        source_keys = [("voices", "hindi", "train"), ("voices", "hindi", "dev")]
        contents = [
            *make_edge_case_audio(),
            make_wav_bytes(np.zeros(8000 * 21), 8000),
            make_wav_bytes(synthesize_speech("का")),
        ]
        for source_key in [
            *source_keys,
            ("accents", None, "test"),
            ("voices", None, "train"),
        ]:
            texts = [*EDGE_CASE_TEXTS, *(self.text("hi", 3) for _ in contents)]
            for content, text in zip(contents, texts):
                clip_id = 1000 - 7 * len(self.tables["source_clips"])
                audio = (
                    {"bytes": content, "path": "old.wav"}
                    if clip_id % 3 or content
                    else None
                )
                self.tables["source_clips"].append(
                    (clip_id, *source_key, audio, text, "??", 1)
                )

    def add_manifest_lines(self):
        def add_version(path, hours, lines):
            rows = [
                (path, make_timestamp(hours), i + 1, line)
                for i, line in enumerate(lines)
            ]
            self.tables["manifest_lines"] += rows + rows[::3]

        def format_lines(*entries):
            return [VALID_LINE_TEMPLATE % entry for entry in entries]

        add_version("odd.json", 0, EDGE_CASE_LINES)
        add_version(
            "rerun.json",
            2,
            format_lines(
                ("same", 1, "a"),
                ("new", 1, "a"),
                ("back", 1, "a"),
                ("edit", 1, "a"),
                ("edit", 1, "b"),
            ),
        )
        add_version(
            "rerun.json",
            0,
            format_lines(("same", 2, "a"), ("back", 1, "a"), ("gone", 1, "a")),
        )
        add_version("rerun.json", 1, format_lines(("same", 1, "a"), ("edit", 1, "a")))
        add_version("emptied.json", 0, format_lines(("same", 1, "a")))
        add_version("emptied.json", 1, ["broken"])
        add_version("nulls.json", 0, ['{"audio_filepath": "a", "duration": 1}'])
        add_version(
            "nulls.json", 1, ['{"audio_filepath": "a", "duration": 1.0, "text": null}']
        )
        self.tables["manifest_lines"].append(
            ("rerun.json", make_timestamp(0), 50_000, "far down")
        )

    def misheard(self, text):
        words = []
        for word in (text or "").split(" "):
            words += self.random.choice([[word]] * 9 + [[], ["a"], [word, "b"]])
        return self.random.choice([" ".join(words)] * 10 + [None, "", text])

    def add_predictions(self):
        validation_rows = [
            row for row in self.tables["utterances"] if row[2] == "valid"
        ]
        self.tables["checkpoints"] = [
            (
                model_id,
                f"run_{model_id % 2}",
                1,
                1000 * (model_id // 3),
                make_timestamp(model_id),
            )
            for model_id in range(8)
        ]
        for model_id, coverage in {
            0: 1,
            1: 1,
            2: 0.4,
            3: 0.9,
            4: 0.9,
            5: 0.9,
            6: 0,
            9: 0.5,
        }.items():
            for utt_id, *_, text, _ in validation_rows:
                if self.random.random() < coverage:
                    for hours in self.random.choice([[1]] * 6 + [[3, 2]]):
                        row = (
                            utt_id,
                            model_id,
                            self.misheard(text),
                            make_timestamp(hours),
                        )
                        self.tables["predictions"] += [row] * self.random.choice(
                            [1, 1, 1, 2]
                        )
            self.tables["predictions"].append(
                (-999, model_id, "stray", make_timestamp(1))
            )
        training_row = next(
            row for row in self.tables["utterances"] if row[2] == "train"
        )
        self.tables["predictions"].append(
            (training_row[0], 0, "a b", make_timestamp(1))
        )
        edge_case_ids = [
            [1280, 1, 1, 1280, 1, 2, 2],
            None,
            [],
            [3, None, 3],
            [-1, 900, 5000, 0, 1024],
        ]
        for i, (utt_id, *_) in enumerate([*validation_rows[:60], (-999,)]):
            random_ids = self.random.choices(
                [*range(12), *range(1024, 1033), 1280], k=9
            )
            token_ids = edge_case_ids[i] if i < len(edge_case_ids) else random_ids
            rows = [(utt_id, 7, "ctc", token_ids), (utt_id, 8, "transducer", token_ids)]
            self.tables["decoder_outputs"] += rows * (1 + i % 2)

    def add_settings(self):
        pieces_by_lang = {
            "en": [
                ("<unk>", 0),
                ("▁a", -1),
                ("ab", -2),
                ("bc", -2),
                ("aa", -3),
                ("abc", -4),
                ("ab", 5),
                ("deab", -5),
                ("de", -0.25),
                *((c, -9) for c in '▁abcd",'),
            ],
            "hi": [
                ("<unk>", 0),
                ("का", -1),
                ("▁का", -2),
                ("खग", -3),
                *((c, -9) for c in "▁कखगा,"),
            ],
            "mr": [("<unk>", 0), ("a", -1)],
        }
        self.tables["vocab_pieces"] = [
            (lang, piece_no, piece, float(score))
            for lang, entries in pieces_by_lang.items()
            for piece_no, (piece, score) in enumerate(entries)
        ]
        self.tables["tone_model"] = [
            (freq_hz, symbol) for symbol, freq_hz in PITCHES.items()
        ]
        self.tables["mixture_sources"] = [
            (dataset, "tarred", pattern, None, weight, tags)
            for dataset, pattern, weight, tags in [
                (
                    "big",
                    "m__OP_0..4_CL_/_OP_7..8_CL_.json",
                    0.3,
                    {"lang": "hi", "style": "read"},
                ),
                ("medium", "m__OP_5..2_CL_.json", 0.8, {"lang": None}),
                ("single", "plain.json", 0.8, None),
                ("", "$1\\_OP_002..03_CL_", 0.1, {}),
                ("loose_hi", "plain.json", 0.4, {"lang": "hi"}),
                ("loose_en", "plain.json", 0.1, {"lang": "en"}),
                ("tarred_a", "m__OP_0..5000_CL_.json", 0.05, None),
                ("tarred_b", "m_*.json", math.nan, None),
                ("unweighted", "plain.json", 0.0, None),
                (SPECIAL_CHARS_NAME, "plain.json", math.inf, None),
                ("rowless", "m__OP_0..1_CL_.json", 2.0, None),
                ("wordless", "plain.json", None, None),
            ]
        ]


def write_tables(output_dir, empty=False):
    """Write all tables with rows in random order. If ``empty``, populate only ``FIXED_TABLES``."""
    builder = _CorpusBuilder()
    builder.add_plain_corpora()
    builder.add_loose_audio()
    builder.add_archives()
    builder.add_source_clips()
    builder.add_manifest_lines()
    builder.add_predictions()
    builder.add_settings()
    for name, rows in builder.tables.items():
        builder.random.shuffle(rows)
        output_rows = rows if name in FIXED_TABLES or not empty else []
        write_table(output_dir / f"{name}.parquet", name, output_rows)
    return output_dir
