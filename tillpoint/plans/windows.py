"""Per-window purchase jobs computed over the whole feed table at once.

The streaming jobs in ``tillpoint.streaming`` produce the same rows window by
window; these batch forms serve backfills and checks.
"""

from __future__ import annotations

from tillpoint.operators import windows as win
from tillpoint.sources.tables import purchase_feed


def _rows(spark, data_dir):
    return win.windowed_deliveries(purchase_feed(spark, data_dir))


def window_reports(spark, data_dir):
    """Per-window report over the whole table."""
    return win.window_report(_rows(spark, data_dir))


def running_reports(spark, data_dir):
    """The purchase report after each window, over the whole table."""
    return win.running_report(win.valid(_rows(spark, data_dir)))


def window_rankings(spark, data_dir):
    """Per-window product ranking over the whole table."""
    return win.window_ranking(win.valid(_rows(spark, data_dir)))


def window_top_products(spark, data_dir):
    """Per-window top product over the whole table."""
    return win.window_top_product(win.valid(_rows(spark, data_dir)))


def window_heads(spark, data_dir):
    """The ten purchases with the smallest message ids of each window."""
    return win.window_head(win.valid(_rows(spark, data_dir)))


def user_totals(spark, data_dir):
    """Purchases and revenue per user over the whole table."""
    return win.user_totals(win.valid(_rows(spark, data_dir)))


def user_updates(spark, data_dir):
    """Per window, the totals so far of each user who bought in it."""
    return win.user_updates(win.valid(_rows(spark, data_dir)))


def user_history(spark, data_dir):
    """After each window, every user seen so far with totals to that window."""
    rows = _rows(spark, data_dir)
    return win.user_history(rows, win.user_updates(win.valid(rows)))


def cumulative_users(spark, data_dir):
    """Per window with purchases: new users and distinct users so far."""
    return win.cumulative_users(win.valid(_rows(spark, data_dir)))


def hourly_approx_users(spark, data_dir):
    """Per arrival hour: purchases and a HyperLogLog estimate of users."""
    return win.hourly_approx_users(win.valid(_rows(spark, data_dir)))
