"""NumPy reference implementation of the token network, one molecule and attention head at a time."""

import math
import re

import numpy as np

from bindloom.functions.tokens import TOKEN_PATTERN
from tests.support import collect_sorted_rows, run_sql


def read_weights(data_dir: str) -> dict[str, np.ndarray]:
    rows = collect_sorted_rows(
        run_sql(data_dir, "SELECT tensor_name, shape, weights FROM model_weights")
    )
    return {name: np.reshape(values, shape) for name, shape, values in rows}


def read_token_ids(data_dir: str) -> dict[str, int]:
    lines = sorted(
        collect_sorted_rows(
            run_sql(data_dir, "SELECT line_no, line_text FROM vocab_lines")
        )
    )
    tokens = ["[PAD]", "[MASK]", "[UNK]", *[text.strip() for _, text in lines]]
    return {token: token_id for token_id, token in enumerate(tokens)}


def encode(smiles: str | None, token_to_id: dict[str, int]) -> np.ndarray:
    token_ids = [
        token_to_id.get(token, 2) for token in re.findall(TOKEN_PATTERN, smiles or "")
    ]
    return np.array((token_ids + [0] * 128)[:128])


def reference_pooled_embedding(
    token_ids: np.ndarray, weights: dict[str, np.ndarray]
) -> np.ndarray:
    def linear(name, x):
        return x @ weights[f"{name}.weight"].T + weights[f"{name}.bias"]

    def layer_norm(name, x):
        x = (x - x.mean(1, keepdims=True)) / np.sqrt(x.var(1, keepdims=True) + 1e-7)
        return x * weights[f"{name}.weight"] + weights[f"{name}.bias"]

    angles = np.array(
        [[position / 10000 ** (j / 16) for j in range(16)] for position in range(128)]
    )
    x = (
        weights["embedding"][token_ids] * math.sqrt(32)
        + np.c_[np.sin(angles), np.cos(angles)]
    )
    for layer in ("layer0", "layer1"):
        qkv = np.split(
            linear(f"{layer}.qkv", layer_norm(f"{layer}.norm1", x)), 24, axis=1
        )
        heads = []
        for query, key, value in zip(qkv[:8], qkv[8:16], qkv[16:]):
            scores = np.where(token_ids == 0, -np.inf, query @ key.T / 2)
            exp_scores = np.exp(scores - scores.max(1, keepdims=True))
            heads.append(exp_scores / exp_scores.sum(1, keepdims=True) @ value)
        x = x + linear(f"{layer}.out", np.hstack(heads))
        hidden = linear(f"{layer}.dense1", layer_norm(f"{layer}.norm2", x))
        activated = hidden * (1 + np.vectorize(math.erf)(hidden / 2**0.5)) / 2
        x = x + linear(f"{layer}.dense2", activated)
    return x.mean(0)


def probability(token_ids: np.ndarray, weights: dict[str, np.ndarray]) -> float | None:
    if not token_ids.any():
        return None
    logit = (
        weights["head.weight"][0] @ reference_pooled_embedding(token_ids, weights)
        + weights["head.bias"][0]
    )
    return 1 / (1 + math.exp(-logit))
