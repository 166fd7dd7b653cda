"""Command line: run one write job over a snapshot folder.

    python -m bazaar <job> <snapshot folder> <output folder>
    python -m bazaar --list

On a cluster, submit the same module with spark-submit; the session it gets
is configured with `bazaar.session.configure`.
"""

from __future__ import annotations

import argparse
import sys

from bazaar.plans import jobs

JOBS = {
    "revenue-report": jobs.write_revenue_report,
    "request-log": jobs.load_request_log,
    "orders": jobs.ingest_orders,
    "catalogue": jobs.ingest_catalogue,
    "accounts": jobs.dedup_accounts,
    "submissions": jobs.ingest_submissions,
    "webhooks-verify": jobs.verify_webhooks,
    "payments": jobs.apply_payments,
    "suspensions": jobs.apply_suspensions,
    "wallet-ledger": jobs.write_wallet_ledger,
    "order-changes": jobs.apply_order_changes,
    "stay-changes": jobs.apply_stay_changes,
    "payouts": jobs.run_payouts,
    "friendships": jobs.record_friendships,
    "outbox": jobs.write_outbox,
    "payout-requests": jobs.decide_payouts,
    "kyc": jobs.open_kyc_records,
    "listings": jobs.intake_listings,
    "month-close": jobs.close_months,
    "merge-accounts": jobs.merge_accounts,
    "references": jobs.audit_references,
    "chat-export": jobs.load_chat_export,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bazaar", description="Run a marketplace data job over one snapshot.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("snapshot", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:16s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.snapshot and args.output):
        parser.error("job, snapshot and output are required")
    from pyspark.sql import SparkSession

    from bazaar.session import configure

    spark = configure(SparkSession.builder.getOrCreate())
    JOBS[args.job](spark, args.snapshot, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
