"""A linear-chain conditional random field (CRF) that tags each token of a text as inside or outside a span.

The score of a tag sequence is the sum of its tagged tokens' *emission* scores, which are linear in their features, plus
a *coupling* weight for each pair of adjacent tagged tokens. With two tags, this is as expressive as a full transition
matrix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    SPACE,
    run_start_mask,
    find_runs,
    normalize_code_points,
    hash_spans,
    offsets_to_segment_ids,
)
from starmart.llm.fitting import minimize, sigmoid

_PREFIX_LENGTHS = (4, 5, 7)
_SUFFIX_LENGTH = 4
_CONVERGENCE_TOLERANCE = 1e-10


class Tokens:
    """A batch of texts tokenized into case-insensitive runs of letters and digits."""

    def __init__(self, texts: pa.Array):
        codes, self.text_bounds = normalize_code_points(texts)
        self.starts, self.ends, self.bounds = find_runs(
            codes != SPACE, self.text_bounds
        )
        self.owners = offsets_to_segment_ids(self.bounds)
        self.follows = ~run_start_mask(self.owners)
        # One byte per letter is enough for hashing, as the letters of an alphabet differ in their low bits.
        self._letters = codes.astype(np.uint8) | (codes > 127).view(np.uint8) << 7

    def stems(self) -> np.ndarray:
        """Return hashes of each token and its prefixes, with one column per token."""
        ends = [
            self.ends,
            *(
                np.minimum(self.starts + length, self.ends)
                for length in _PREFIX_LENGTHS
            ),
        ]
        return _stack_feature_hashes(
            [hash_spans(self._letters, self.starts, end) for end in ends]
        )

    def features(self) -> np.ndarray:
        """Return hashes of each token's stems, suffix and two neighbours, with one column per token."""
        stems = self.stems()
        suffix = hash_spans(
            self._letters,
            np.maximum(self.ends - _SUFFIX_LENGTH, self.starts),
            self.ends,
        )
        prev_token = np.roll(stems[0], 1) * self.follows
        next_token = np.roll(stems[0] * self.follows, -1)
        return _stack_feature_hashes([*stems, suffix, prev_token, next_token])


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF with one weight per known feature. Out-of-vocabulary features use the last weight, which is 0."""

    known: pa.Array
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probability that each token is tagged, given its full text."""
        emissions = (
            self.weights.take(
                _lookup_feature_indices(tokens.features(), self.known)
            ).sum(axis=0)
            + self.bias
        )
        forward, backward = forward_backward(emissions, tokens.follows, self.coupling)
        return sigmoid(forward + emissions + backward)


def forward_backward(
    emissions: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's forward and backward messages as log odds. Sequences start where ``has_prev`` is False."""
    has_next = np.roll(has_prev, -1)
    return (
        _compute_forward_messages(emissions, has_prev, coupling),
        _compute_forward_messages(emissions[::-1], has_next[::-1], coupling)[::-1],
    )


def fit_tagger(texts: pa.Array, tags: np.ndarray, l2_penalty: float = 0.05) -> Tagger:
    """Fit a tagger by L2-regularized maximum likelihood. ``tags`` holds one boolean per token of ``texts``.

    The vocabulary is limited to features that occur on at least one tagged token.
    """
    tokens = Tokens(texts)
    if len(tags) != len(tokens.starts):
        raise ValueError(f"{len(tags)} tags were given for {len(tokens.starts)} tokens")
    features = tokens.features()
    vocabulary = pa.array(np.unique(features[:, tags]))
    if not tags.any():
        return Tagger(vocabulary, np.zeros(1), bias=-np.inf, coupling=0.0)
    feature_indices = _lookup_feature_indices(features, vocabulary)
    pair_ends = np.flatnonzero(tokens.follows)
    tagged_pairs = np.sum(tags[pair_ends] & tags[pair_ends - 1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = params[-2:]
        emissions = np.append(params[:-2], 0).take(feature_indices).sum(axis=0) + bias
        forward, backward = forward_backward(emissions, tokens.follows, coupling)
        forward_logits = forward + emissions
        marginals = sigmoid(forward_logits + backward)
        loss = (
            np.logaddexp(0, forward_logits).sum()
            - emissions[tags].sum()
            - coupling * tagged_pairs
        )
        errors = marginals - tags
        feature_gradient = sum(
            np.bincount(row, errors, len(vocabulary) + 1) for row in feature_indices
        )[:-1]
        expected_pairs = marginals[pair_ends] @ sigmoid(
            forward_logits[pair_ends - 1] + coupling
        )
        gradient = np.append(
            feature_gradient, [errors.sum(), expected_pairs - tagged_pairs]
        )
        return loss + l2_penalty / 2 * (params @ params), gradient + l2_penalty * params

    fitted_params = minimize(objective, np.zeros(len(vocabulary) + 2), steps=50)
    return Tagger(vocabulary, np.append(fitted_params[:-2], 0), *fitted_params[-2:])


def _compute_forward_messages(
    emissions: np.ndarray, has_prev: np.ndarray, coupling: float
) -> np.ndarray:
    """Run the vectorized forward pass to convergence, recomputing a message whenever its predecessor changes."""
    messages = np.zeros(len(emissions))
    has_prev = np.append(has_prev, False)
    pending = np.flatnonzero(has_prev)
    while len(pending):
        updated = np.log1p(
            sigmoid(emissions[pending - 1] + messages[pending - 1])
            * np.expm1(np.clip(coupling, -30, 30))
        )
        changed = pending[np.abs(updated - messages[pending]) > _CONVERGENCE_TOLERANCE]
        messages[pending] = updated
        pending = changed[has_prev[changed + 1]] + 1
    return messages


def _stack_feature_hashes(rows: list[np.ndarray]) -> np.ndarray:
    """Stack rows of hashes, salting each by row index so the same text yields a different feature in each row."""
    return np.stack(rows) + np.arange(len(rows), dtype=np.uint64)[:, None]


def _lookup_feature_indices(features: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.index_in(features.ravel(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .reshape(features.shape)
    )
