"""Vectorized search for the comparables of all subject listings in a tile."""

import numpy as np
import pyarrow as pa

from ochava.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


class _AreaCursor:
    """Per-subject cursors that scan one day's candidates by increasing area difference.

    A ``sign`` of 1 scans equal and larger areas; -1 scans smaller ones.
    """

    def __init__(self, sign: int, subjects: dict, candidates: dict) -> None:
        self.own_area = sign * subjects["area"]
        self.own_url = subjects["url"]
        areas, area_rank = np.unique(sign * candidates["area"], return_inverse=True)
        self.nearest = np.searchsorted(
            areas, self.own_area, "left" if sign > 0 else "right"
        )
        self.beyond = np.searchsorted(
            areas, self.own_area + subjects["area"] // 5, "right"
        )

        self.day_stride = len(areas)
        keys = candidates["day"] * self.day_stride + area_rank
        order = np.lexsort((candidates["unit_price"], keys))
        self.keys = keys[order]
        # Append a sentinel so that exhausted cursors stay in bounds.
        self.area = np.append(areas[area_rank[order]], 0)
        self.price = np.append(candidates["unit_price"][order], 0)
        self.url = np.append(candidates["url"][order], -1)
        url_changes = np.flatnonzero(np.diff(self.url)) + 1
        self.next_url_at = np.repeat(url_changes, np.diff(url_changes, prepend=0))
        self.at, self.stop = np.zeros((2, len(self.own_area)), dtype=np.int64)

    def open_day(self, subject_idx: np.ndarray, day: np.ndarray) -> None:
        """Move the given subjects' cursors to the candidate closest in area on ``day``."""
        self.at[subject_idx] = np.searchsorted(
            self.keys, day * self.day_stride + self.nearest[subject_idx]
        )
        self.stop[subject_idx] = np.searchsorted(
            self.keys, day * self.day_stride + self.beyond[subject_idx]
        )

    def peek(self, subject_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the next candidate's area gap and price, skipping the subject's own url.

        The gap is infinite if the cursor is exhausted.
        """
        same_url_idx = subject_idx[
            self.url[self.at[subject_idx]] == self.own_url[subject_idx]
        ]
        self.at[same_url_idx] = self.next_url_at[self.at[same_url_idx]]
        pos = self.at[subject_idx]
        gap = np.where(
            pos < self.stop[subject_idx],
            self.area[pos] - self.own_area[subject_idx],
            np.inf,
        )
        return gap, self.price[pos]


def _comparable_prices(subjects: dict, candidates: dict, k: int) -> np.ndarray:
    """Return the unit prices of each subject's comparables, padded to ``k`` with infinity."""
    days, candidates["day"] = np.unique(candidates["day_start"], return_inverse=True)
    first_day = np.searchsorted(days, subjects["kind_start"])
    day = np.searchsorted(days, subjects["day_start"])
    larger = _AreaCursor(1, subjects, candidates)
    smaller = _AreaCursor(-1, subjects, candidates)
    prices = np.full((len(day), k), np.inf)
    n_found = np.zeros(len(day), dtype=np.int64)

    pending = np.flatnonzero(day > first_day)
    while pending.size:
        day[pending] -= 1
        larger.open_day(pending, day[pending])
        smaller.open_day(pending, day[pending])
        active = pending
        while active.size:
            (gap_up, price_up), (gap_down, price_down) = larger.peek(
                active
            ), smaller.peek(active)
            use_larger = (gap_up < gap_down) | (
                (gap_up == gap_down) & (price_up <= price_down)
            )
            price = np.where(use_larger, price_up, price_down)
            has_candidate = np.minimum(gap_up, gap_down) < np.inf
            active = active[has_candidate]
            use_larger = use_larger[has_candidate]
            prices[active, n_found[active]] = price[has_candidate]
            n_found[active] += 1
            larger.at[active] += use_larger
            smaller.at[active] += ~use_larger
            active = active[n_found[active] < k]
        pending = pending[(n_found[pending] < k) & (day[pending] > first_day[pending])]
    return prices


def appraise_tile(subjects: pa.Table, earlier: pa.Table, *, k: int) -> pa.Table:
    """Count each subject's comparables and estimate its value from their median unit price.

    Candidates are the subjects themselves plus the listings carried over from ``earlier`` tiles.
    Input areas and unit prices are in hundredths.
    """

    def concat_column(name: str) -> pa.ChunkedArray:
        return pa.chunked_array(
            subjects[name].chunks + earlier[name].chunks, subjects[name].type
        )

    candidates = {
        name: concat_column(name).to_numpy() for name in ("area", "unit_price")
    }
    candidates["url"] = (
        concat_column("url").dictionary_encode().combine_chunks().indices.to_numpy()
    )
    # Offset each kind by the number of dates to build a composite key ordered by (kind, date).
    dates, date_rank = np.unique(
        concat_column("fecha_publicacion").to_numpy(), return_inverse=True
    )
    candidates["kind_start"] = concat_column("kind_start").to_numpy() * len(dates)
    candidates["day_start"] = candidates["kind_start"] + date_rank
    subject_cols = {
        name: values[: subjects.num_rows] for name, values in candidates.items()
    }

    prices = np.sort(_comparable_prices(subject_cols, candidates, k), axis=1)
    count = np.isfinite(prices).sum(axis=1)
    median_idx = np.stack([np.maximum(count - 1, 0) // 2, count // 2], axis=1)
    median = np.where(
        count > 0, np.take_along_axis(prices, median_idx, axis=1).mean(axis=1), 0
    )
    return pa.table(
        {
            "propiedad_id": subjects["propiedad_id"],
            "precio_usd": subjects["precio_usd"],
            "comparables": count.astype(np.int32),
            "estimated_usd": pa.array(
                median * subject_cols["area"] / 10_000, mask=count == 0
            ),
        }
    )
