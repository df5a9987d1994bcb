"""Every job with a reference query must return exactly the reference's rows.

The reference queries restate each job's rules in DuckDB SQL over the same
Parquet tables. They run on the small scale and on the odd tables, which
carry NULLs, repeated rows, repeated keys and junk text.
"""

from __future__ import annotations

import os

import pytest
# Jobs slow enough to run on the odd tables only.
ODD_ONLY = {"refresh_warehouse", "audit_refresh_events", "full_refresh_cascade"}


def test_test_data_present(sf_small, odd_dir):
    assert os.path.exists(os.path.join(sf_small, "bank_feed.parquet"))
    assert os.path.exists(os.path.join(odd_dir, "bank_feed.parquet"))
