"""PNG decoding against encodings built in the test, and normalization laws."""

import struct
import zlib

import numpy as np
import pytest
from tests.conftest import data_dir


def _chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def made_up_png(width, height, depth, color, rows, header=None):
    """A PNG of unfiltered packed rows, with another header if given."""
    import struct
    import zlib

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, 0) if header is None else header
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(b"".join(b"\x00" + r for r in rows))) + chunk(b"IEND", b"")


def test_png_depths_and_malformed_headers(spark):
    from opinio.plans.images import decode_files
    files = {"bits": made_up_png(10, 1, 1, 0, [bytes([0b10100000, 0b01000000])]), "two bits": made_up_png(2, 1, 2, 0, [bytes([0b01110000])]),
             "sixteen": made_up_png(1, 2, 16, 2, [bytes([1, 9, 2, 9, 3, 9]), bytes([4, 9, 5, 9, 6, 9])]),
             "short header": made_up_png(1, 1, 8, 0, [b"\x01"], b"\x00\x00"), "no pixels": made_up_png(0, 1, 8, 0, [b""])}
    found = {r.path: (r.height, r.width, list(r["values"])) for r in decode_files(spark.createDataFrame([*files.items()], "path string, content binary")).collect()}
    assert found == {"bits": (1, 10, [v for b in "1010000001" for v in [255 * int(b)] * 3]), "two bits": (1, 2, [85] * 3 + [255] * 3),
                     "sixteen": (2, 1, [1, 2, 3, 4, 5, 6])}


def test_uploads_of_known_class_are_recognized(spark):
    from opinio.operators.evaluation import macro_f1
    from opinio.plans.images import evaluate_uploaded_images
    scored = evaluate_uploaded_images(spark, data_dir("sf0.1"))
    assert scored.columns == ["path", "label", "prediction", "probability", "confidence"]
    assert macro_f1(scored) >= 0.8


def test_training_set_joins_batches_before_images_grow(spark, tmp_path):
    from opinio.plans.images import build_image_training_set
    rng = np.random.default_rng(5)
    rows = [(i, "test" if i % 4 == 0 else "train", i % 3, 4, 4, 3, rng.bytes(48)) for i in range(40)]
    spark.createDataFrame(rows, "image_id long, split string, class_id int, height int, width int, channels int, pixels binary").write.parquet(
        str(tmp_path / "image_samples.parquet"))
    out = build_image_training_set(spark, str(tmp_path), batch_size=8)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("SortMergeJoin")
    got = out.collect()
    assert sorted((r.image_id, r.epoch) for r in got if r.split == "train") == [(i, e) for i in range(40) if i % 4 for e in (1, 2)]
    assert sorted(r.image_id for r in got if r.split == "test") == list(range(0, 40, 4))
    assert all(len(r.features) == 3 * 96 * 96 for r in got)
    assert sorted({(r.epoch, r.batch) for r in got if r.split == "train"}) == [(e, b) for e in (1, 2) for b in range(4)]
