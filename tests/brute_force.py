"""Brute-force reference implementations that share no code with the library."""

import hashlib
import math
import re
import struct
from collections import Counter
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

import numpy as np


def words(text):
    return [word for word in re.split("[ \t\r\n]", text or "") if word]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def get_bucket_index(duration, edges):
    return sum(edge < duration for edge in edges)


def decode_wav(content):
    """Decode WAV bytes to metadata and a (frames, channels) array. Return None if unreadable."""
    if not content or content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return None
    chunks, remaining = {}, content[12:]
    while len(remaining) >= 8:
        size = int.from_bytes(remaining[4:8], "little")
        if len(remaining) >= 8 + size:
            chunks.setdefault(remaining[:4], remaining[8 : 8 + size])
        remaining = remaining[8 + size + size % 2 :]
    if b"fmt " not in chunks or b"data" not in chunks:
        return None
    format_tag, channels, rate, _, _, bits = struct.unpack(
        "<HHIIHH", chunks[b"fmt "][:16]
    )
    format_tag = chunks[b"fmt "][24] if format_tag == 0xFFFE else format_tag
    if format_tag not in (1, 3) or not channels or not rate:
        return None
    if format_tag == 3:
        values = np.frombuffer(chunks[b"data"], f"<f{bits // 8}").astype(float)
    else:
        sample_bytes = np.frombuffer(chunks[b"data"], np.uint8).reshape(-1, bits // 8)
        scale = 2 ** (bits - 1)
        unsigned = sample_bytes @ 256 ** np.arange(bits // 8)
        values = ((unsigned if bits == 8 else unsigned ^ scale) - scale) / scale
    samples = values.reshape(-1, channels)
    return SimpleNamespace(
        coding="pcm" if format_tag == 1 else "float",
        bits=bits,
        rate=rate,
        channels=channels,
        frames=len(samples),
        samples=samples,
        mono=samples.mean(axis=1),
        model_samples=math.ceil(Fraction(len(samples) * 16000, rate)),
    )


def decode_embedded_wav(clip):
    return decode_wav((clip.audio_filepath or {}).get("bytes"))


def read_tar(content):
    """Return a tar archive's members keyed by name, and whether the archive is corrupt."""
    members, long_name = {}, None
    while any(header := content[:512]):
        checksum = sum(header[:148]) + 8 * ord(" ") + sum(header[156:])
        if len(header) < 512 or header[148:154] != b"%06o" % checksum:
            return members, True
        size = int(header[124:135], 8)
        type_flag = header[156:157]
        data = content[512 : 512 + size]
        content = content[512 + math.ceil(size / 512) * 512 :]
        if len(data) < size:
            return members, True
        name = long_name or header[:100].rstrip(b"\0")
        long_name = None
        if type_flag == b"L":
            long_name = data.rstrip(b"\0")
        elif type_flag == b"x":
            long_name = next(iter(re.findall(rb"\d+ path=(.*)\n", data)), None)
        elif type_flag == b"0":
            members.setdefault(name.decode(), data)
    # A long-name record with no entry after it counts as a truncated header.
    return members, long_name is not None


def archive_members(corpus):
    """Return the bytes of every archive member, keyed by ``(dataset, shard_id, name)``."""
    return {
        (shard.dataset, shard.shard_id, name): content
        for shard in corpus.rows("tar_shards")
        for name, content in read_tar(shard.tar_bytes)[0].items()
    }


def routed_clips(corpus):
    """Yield ``(route, clip, decoded audio)`` for each registry entry's clips, by ``clip_id``."""
    for entry in corpus.rows("source_registry"):
        join_key = (entry.dataset, entry.subset_name, entry.stored_split)
        for clip in sorted(corpus.rows("source_clips"), key=lambda clip: clip.clip_id):
            if (clip.dataset, clip.subset_name, clip.stored_split) == join_key:
                route = (entry.dataset, entry.split, entry.lang_tag)
                yield route, clip, decode_embedded_wav(clip)


def filter_readable_audio(corpus, rows):
    decoded = ((row, decode_wav(corpus.files.get(row.audio_filepath))) for row in rows)
    return [(row, wav) for row, wav in decoded if wav]


@cache
def _mel_bank(bands):
    def mel_to_hz(mel):
        return mel * 200 / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27)

    max_mel = 15 + 27 * math.log(8, 6.4)
    band_edges = [mel_to_hz(max_mel * step / (bands + 1)) for step in range(bands + 2)]
    fft_freqs = np.arange(257) * 16000 / 512
    triangles = zip(band_edges, band_edges[1:], band_edges[2:])
    return np.array(
        [np.interp(fft_freqs, t, [0, 2 / (t[2] - t[0]), 0]) for t in triangles]
    )


def log_mel(signal, bands):
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(400) / 399)
    padded = np.concatenate([np.zeros(200), signal, np.zeros(400)])
    frames = (padded[160 * t : 160 * t + 400] for t in range(len(signal) // 160 + 1))
    power_spectra = (
        np.abs(np.fft.fft(frame * window, 512)[:257]) ** 2 for frame in frames
    )
    return np.array(
        [np.log(_mel_bank(bands) @ power + 2**-24) for power in power_spectra]
    )


def hear_tones(wav, tone_model):
    tones = sorted((row.freq_hz, row.symbol) for row in tone_model)
    frame_size = wav.rate // 25
    basis = np.exp(
        -2j * np.pi * np.outer([t[0] for t in tones], np.arange(frame_size)) / wav.rate
    )
    text, previous = "", None
    for start in range(0, wav.frames - frame_size + 1, frame_size):
        frame = wav.mono[start : start + frame_size]
        is_silent = math.sqrt(np.mean(frame**2)) < 0.01
        symbol = "" if is_silent else tones[np.abs(basis @ frame).argmax()][1]
        text = text + symbol * (symbol != previous)
        previous = symbol
    return text


def align(ref, hyp):
    """Return a minimum-edit alignment as (reference, hypothesis) index pairs. None marks a gap."""
    costs = [list(range(len(hyp) + 1))]
    for i, ref_item in enumerate(ref, 1):
        prev_row, row = costs[-1], [i]
        for j, hyp_item in enumerate(hyp, 1):
            row.append(
                min(
                    prev_row[j - 1] + (ref_item != hyp_item),
                    prev_row[j] + 1,
                    row[-1] + 1,
                )
            )
        costs.append(row)
    i, j, pairs = len(ref), len(hyp), []
    while i or j:
        if i and j and costs[i][j] == costs[i - 1][j - 1] + (ref[i - 1] != hyp[j - 1]):
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif i and costs[i][j] == costs[i - 1][j] + 1:
            i -= 1
            pairs.append((i, None))
        else:
            j -= 1
            pairs.append((None, j))
    return pairs[::-1]


def aligned_items(ref, hyp):
    pairs = align(ref, hyp)
    return [
        (None if i is None else ref[i], None if j is None else hyp[j]) for i, j in pairs
    ]


def distance(ref, hyp):
    return sum(a != b for a, b in aligned_items(ref, hyp))


def get_latest_prediction_pairs(corpus):
    """Return the latest ``(model_id, utterance, hypothesis)`` per model and known utterance."""
    utterances = {row.utt_id: row for row in corpus.rows("utterances")}
    sorted_predictions = sorted(
        corpus.rows("predictions"), key=lambda row: row.written_at
    )
    latest = {(row.model_id, row.utt_id): row.pred_text for row in sorted_predictions}
    return [
        (m, utterances[u], text) for (m, u), text in latest.items() if u in utterances
    ]


def make_word_tokenizer(pieces):
    """Build a function that maps a word to piece ids from one language's vocabulary rows."""
    vocab = {}
    for row in sorted(pieces, key=lambda row: row.piece_no):
        vocab.setdefault(row.piece, row)

    @cache
    def tokenize(word):
        symbols = list("▁" + word)
        while candidates := [
            (-vocab[symbols[i] + symbols[i + 1]].score, i)
            for i in range(len(symbols) - 1)
            if symbols[i] + symbols[i + 1] in vocab
        ]:
            i = min(candidates)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [vocab[symbol].piece_no if symbol in vocab else 0 for symbol in symbols]

    return tokenize


def tokenize_rows(corpus, rows):
    """Return each English or Hindi row with its token ids in the combined vocabulary."""
    offsets = {"en": 0, "hi": 1024}
    pieces = corpus.rows("vocab_pieces")
    tokenizers = {
        lang: make_word_tokenizer([p for p in pieces if p.lang == lang])
        for lang in offsets
    }
    return [
        (
            row,
            [
                offsets[row.lang] + n
                for word in words(row.text)
                for n in tokenizers[row.lang](word)
            ],
        )
        for row in rows
        if row.lang in offsets
    ]


def _merge_pair(symbols, pair):
    result, i = [], 0
    while i < len(symbols):
        width = 2 if symbols[i : i + 2] == pair else 1
        result.append("".join(symbols[i : i + width]))
        i += width
    return tuple(result)


def plain_bpe(texts, vocab_size, coverage=Fraction(99, 100)):
    """Train BPE and return the merged pieces in order, the alphabet, and the total token count."""
    counts = Counter(word for text in texts for word in words(text))
    char_counts = Counter(
        char for text in texts for word in words(text) for char in word
    )
    alphabet, covered = {"▁"}, 0
    for char, count in sorted(
        char_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        if covered < coverage * char_counts.total():
            alphabet.add(char)
        covered += count
    oov_chars = set(char_counts) - alphabet
    splits = {}
    pair_counts = Counter()
    merges = []

    def update_split(word, new_symbols):
        for sign, symbols in ((-1, splits.get(word, ())), (1, new_symbols)):
            for pair in zip(symbols, symbols[1:]):
                if oov_chars.isdisjoint(pair):
                    pair_counts[pair] += sign * counts[word]
        splits[word] = new_symbols

    for word in counts:
        update_split(word, tuple("▁" + word))
    while len({"<unk>", *alphabet, *merges}) < vocab_size and (
        max_count := max([0, *pair_counts.values()])
    ):
        best_pair = min(
            pair for pair, count in pair_counts.items() if count == max_count
        )
        piece = "".join(best_pair)
        for word in [word for word in counts if piece in "▁" + word]:
            update_split(word, _merge_pair(splits[word], best_pair))
        merges += [piece] * (piece != "<unk>" and piece not in merges)
    return (
        merges,
        sorted(alphabet),
        sum(len(splits[word]) * counts[word] for word in counts),
    )


def compute_quotas(rows, mixture):
    """Return per-dataset sampling quotas (largest remainder method) and the eligible rows."""
    valid_sources = [
        s for s in mixture if s.weight is not None and 0 < s.weight < math.inf
    ]
    datasets = {row.dataset for row in rows}
    weights = {
        s.dataset: Fraction(str(s.weight))
        for s in valid_sources
        if s.dataset in datasets
    }
    pool = [row for row in rows if row.dataset in weights]
    shares = {
        name: len(pool) * weight / sum(weights.values())
        for name, weight in weights.items()
    }
    quotas = Counter({name: int(share) for name, share in shares.items()})
    while quotas.total() < len(pool):
        quotas[min(shares, key=lambda name: (quotas[name] - shares[name], name))] += 1
    return +quotas, pool
