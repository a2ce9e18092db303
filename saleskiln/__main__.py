"""Command line: run one profile's full refresh.

    python -m saleskiln <profile> <data_dir> <out_dir>

``profile`` is one of valid_sales, repair, clamp, tolerant, strict, flag, known_age.
Every table of the profile is rewritten below ``out_dir``; the job's returned table is
summarised on standard output.
"""

from __future__ import annotations

import sys

from saleskiln.plans import clamp, flag, known_age, repair, strict, tolerant, valid_sales
from saleskiln.session import build_session

PROFILES = {
    "valid_sales": valid_sales.run_refresh, "repair": repair.run_refresh,
    "clamp": clamp.run_refresh, "tolerant": tolerant.run_refresh,
    "strict": strict.run_refresh, "flag": flag.run_refresh,
    "known_age": known_age.run_refresh,
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in PROFILES:
        print(__doc__)
        return 2
    profile, data_dir, out_dir = argv
    spark = build_session()
    result = PROFILES[profile](spark, data_dir, out_dir)
    print(f"{profile}: {result.count()} rows in the returned table; tables under {out_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
