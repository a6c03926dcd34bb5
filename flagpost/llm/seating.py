"""Random sampling for the Pitman-Yor Chinese restaurant process.

Sampling is stateless: every draw is a function of a key and a stream number. All tasks therefore draw the same values
for a given word, and task retries are deterministic.
"""

from itertools import count

import numpy as np

from flagpost.llm.batches import splitmix64

# Maximum customers per dish for which the table count is sampled from its exact distribution.
MAX_EXACT_CUSTOMERS = 512


def derive_keys(keys: np.ndarray, stream: int) -> np.ndarray:
    """Derive new keys whose draws are independent of those of ``keys`` and of other streams."""
    return splitmix64(
        keys.view(np.uint64) ^ splitmix64(np.array([stream % 2**63 + 1], np.uint64))
    )


def uniform(keys: np.ndarray) -> np.ndarray:
    """Draw one uniform sample per key from the open interval (0, 1)."""
    return ((derive_keys(keys, 0) >> 12) + 0.5) / 2**52


def normal(keys: np.ndarray) -> np.ndarray:
    """Draw one standard normal sample per key."""
    return np.sqrt(-2 * np.log(uniform(derive_keys(keys, 1)))) * np.cos(
        2 * np.pi * uniform(derive_keys(keys, 2))
    )


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Draw one unit-scale gamma sample per key, using the method of Marsaglia and Tsang (2000)."""
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    for attempt in count(3):
        mode = shapes[pending] + 2 / 3
        attempt_keys = derive_keys(keys[pending], attempt)
        z = normal(attempt_keys)
        root = np.maximum(1 + z / np.sqrt(9 * mode), 1e-100)
        cube = root * root * root
        samples[pending] = mode * cube
        pending = pending[
            np.log(uniform(attempt_keys))
            >= z * z / 2 + mode * (1 - cube + np.log(cube))
        ]
        if not len(pending):
            return np.maximum(samples * uniform(keys) ** (1 / shapes), 1e-100)


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Compute log generalized Stirling numbers.

    Entry ``[c, t]`` is the log of the total weight of all seating arrangements of ``c`` customers at ``t`` tables.
    """
    log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_weights[1, 1] = 0
    for n in range(1, max_customers):
        existing_table_term = log_weights[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_weights[n + 1, 1 : n + 2] = np.logaddexp(
            np.append(existing_table_term, -np.inf), log_weights[n, : n + 1]
        )
    return log_weights


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Resample the table count of each dish, weighting every table by the dish's rate.

    Predictions depend on the seating arrangement only through this count. Above ``MAX_EXACT_CUSTOMERS`` customers, it
    is sampled from a normal approximation.
    """
    table_counts = np.minimum(customers, 1)
    stirling = log_stirling(discount, MAX_EXACT_CUSTOMERS)
    for power in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        bucket_max = 1 << power
        dishes = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        for batch in np.array_split(dishes, len(dishes) * bucket_max // 2**18 + 1):
            log_weights = stirling[customers[batch], 1 : bucket_max + 1] + np.outer(
                np.log(rates[batch]), np.arange(bucket_max)
            )
            cumulative = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            table_counts[batch] += (
                cumulative < uniform(keys[batch])[:, None] * cumulative[:, -1:]
            ).sum(axis=1)
    use_approx = customers > MAX_EXACT_CUSTOMERS
    table_counts[use_approx] = _sample_table_counts_approx(
        customers[use_approx], rates[use_approx], discount, keys[use_approx]
    )
    return table_counts


def _sample_table_counts_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts from a normal approximation.

    The mean and variance come from the saddle point of the seating arrangements' generating function,
    ``exp(rate * (1 - (1 - z) ** discount) / discount)``.
    """
    low = np.full(len(keys), -600.0)
    high = np.full(len(keys), 600.0)
    for _ in range(50):
        log_odds = (low + high) / 2
        log_complement = -np.logaddexp(0, log_odds)
        too_high = np.log(rates) + log_odds + discount * log_complement > np.log(
            customers
        )
        low = np.where(too_high, low, log_odds)
        high = np.where(too_high, log_odds, high)
    mean = -rates / discount * np.expm1(discount * log_complement)
    variance = np.maximum(mean - customers / (1 + (1 - discount) * np.exp(log_odds)), 0)
    return np.clip(
        np.rint(1 + mean + np.sqrt(variance) * normal(keys)), 1, customers
    ).astype(np.int64)
