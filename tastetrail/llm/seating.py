"""Sample table counts per dish (token type) in a Pitman-Yor Chinese restaurant process.

Given a new-table weight x, the seating arrangements of c customers at t tables have total weight
``x**t * S(c, t)``, where S is the generalised Stirling number for the discount. Predictions depend
on an arrangement only through t, so sampling t resamples all customers of a dish at once, at a
cost that does not grow with the dish's frequency.
"""

import numpy as np

# Above this customer count, the saddle-point approximation has negligible error.
MAX_TABULATED_CUSTOMERS = 512


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Compute ``log S(c, t)`` for all c and t up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0.0
    for customers in range(max_customers):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers + 1, tables], existing_table_term
        )
    return log_s


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count given its customer count and ``new_table_weight``."""
    log_s = log_stirling(
        discount, min(MAX_TABULATED_CUSTOMERS, customers.max(initial=1))
    )
    tables = np.ones_like(customers)
    for bucket_max in 2 ** np.arange(1, MAX_TABULATED_CUSTOMERS.bit_length()):
        indices = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        log_weights = log_s[customers[indices], 1 : bucket_max + 1]
        log_weights += np.log(new_table_weight[indices, None]) * np.arange(
            log_weights.shape[1]
        )
        cumulative = np.exp(
            log_weights - log_weights.max(axis=1, keepdims=True)
        ).cumsum(axis=1)
        tables[indices] += (
            cumulative < cumulative[:, -1:] * rng.random((len(indices), 1))
        ).sum(axis=1)
    is_large = customers > MAX_TABULATED_CUSTOMERS
    tables[is_large] = _sample_table_counts_approx(
        customers[is_large], new_table_weight[is_large], discount, rng
    )
    return tables


def _sample_table_counts_approx(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a binomial matching the mean and variance at the saddle point z.

    Table sizes have the generating function ``(1 - (1 - z)**discount) / discount``. At the saddle
    point their expected sum equals the customer count; it is found by bisection in logit space.
    """
    logit = np.zeros(len(customers))
    for step in 300 / 2 ** np.arange(48):
        z = 1 / (1 + np.exp(-logit))
        one_minus_z = 1 / (1 + np.exp(logit))
        logit += np.where(
            new_table_weight * z * one_minus_z ** (discount - 1) < customers,
            step,
            -step,
        )
    mean = -new_table_weight / discount * np.expm1(-discount * np.logaddexp(0, logit))
    mean_minus_variance = customers * one_minus_z / (one_minus_z + z * (1 - discount))
    trials = np.ceil(mean / np.clip(mean_minus_variance / mean, 1e-4, 1)).astype(
        np.int64
    )
    return np.minimum(1 + rng.binomial(trials, mean / trials), customers)
