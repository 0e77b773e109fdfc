"""Build a minimal ONNX embedding lookup model and its tokenizer for tests."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

FLOAT, INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    return b"".join(
        (
            _encode_varint(field_number * 8) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number * 8 + 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_value_info(name: bytes, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def write_toy_model(
    model_dir: Path, vectors: dict[str, list[float]], masked: bool = False
) -> None:
    vectors = {"[UNK]": [0, 0], "[CLS]": [0, 0], **vectors}
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(vectors)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", None, [("[CLS]", 1)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))

    raw_data = np.float32(list(vectors.values())).tobytes()
    embedding_table = _encode_message(
        (1, len(vectors)), (1, 2), (2, FLOAT), (8, b"table"), (9, raw_data)
    )
    gather_node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
    )
    io_fields = (11, _encode_value_info(b"input_ids", INT64)), (
        12,
        _encode_value_info(b"vectors", FLOAT),
    )
    if masked:
        io_fields += ((11, _encode_value_info(b"attention_mask", INT64)),)
    graph = _encode_message(
        (1, gather_node), (2, b"toy"), (5, embedding_table), *io_fields
    )
    ir_version = (1, 8)
    opset_import = (8, _encode_message((2, 13)))
    (model_dir / "model.onnx").write_bytes(
        _encode_message(ir_version, (7, graph), opset_import)
    )
