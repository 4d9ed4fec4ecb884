"""Every job by name, for the command line and for schedulers."""

from vouchgraph.streaming import jobs as streaming

from vouchgraph.plans import analysis, directory, edges, ingest, maintenance, members, recovery, statistics

JOBS = {
    "user_count": members.user_count,
    "confirmation_count": members.confirmation_count,
    "given_count": members.given_count,
    "received_count": members.received_count,
    "visible_users": members.visible_users,
    "visible_confirmations": members.visible_confirmations,
    "user_directory": members.user_directory,
    "user_roster": members.user_roster,
    "newcomers": members.newcomers,
    "reciprocity_report": members.reciprocity_report,
    "graph_summary": members.graph_summary,
    "overview": members.overview,
    "confirmations_by_month": statistics.confirmations_by_month,
    "users_by_month": statistics.users_by_month,
    "monthly_series": statistics.monthly_series,
    "yearly_totals": statistics.yearly_totals,
    "monthly_report": statistics.monthly_report,
    "confirmations_per_day": statistics.confirmations_per_day,
    "confirmations_given": edges.confirmations_given,
    "confirmations_received": edges.confirmations_received,
    "pair_detail": edges.pair_detail,
    "mutual_pairs": edges.mutual_pairs,
    "has_confirmed": edges.has_confirmed,
    "confirmation_lookup": edges.confirmation_lookup,
    "users_by_id": edges.users_by_id,
    "users_by_name": edges.users_by_name,
    "recent_confirmations": edges.recent_confirmations,
    "daily_digest": edges.daily_digest,
    "format_feed": edges.format_feed,
    "mask_hidden": edges.mask_hidden,
    "sort_report": edges.sort_report,
    "feed_page": edges.feed_page,
    "resolve_account_ids": directory.resolve_account_ids,
    "blocked_users": directory.blocked_users,
    "previous_names": directory.previous_names,
    "rename_chains": directory.rename_chains,
    "directory_mismatch": directory.directory_mismatch,
    "name_collisions": directory.name_collisions,
    "user_profile": directory.user_profile,
    "ingest_confirmations": ingest.ingest_confirmations,
    "register_users": ingest.register_users,
    "verify_users": ingest.verify_users,
    "daily_ingest": ingest.daily_ingest,
    "touch_users": ingest.touch_users,
    "replay_verification": ingest.replay_verification,
    "verification_drift": ingest.verification_drift,
    "check_constraints": ingest.check_constraints,
    "refresh_monthly_stats": maintenance.refresh_monthly_stats,
    "read_monthly_stats": maintenance.read_monthly_stats,
    "export_snapshot": maintenance.export_snapshot,
    "snapshot_diff": maintenance.snapshot_diff,
    "mutual_components": analysis.mutual_components,
    "confirmation_hops": analysis.confirmation_hops,
    "approx_distinct_givers_by_month": analysis.approx_distinct_givers_by_month,
    "approx_degree_quantiles": analysis.approx_degree_quantiles,
    "approx_top_receivers": analysis.approx_top_receivers,
    "ban_risk_scores": analysis.ban_risk_scores,
    "sync_member_names": ingest.sync_member_names,
    "trust_scores": analysis.trust_scores,
    "meetup_report": analysis.meetup_report,
    "cohort_activity": analysis.cohort_activity,
    "suggest_contacts": analysis.suggest_contacts,
    "ban_fallout": analysis.ban_fallout,
    "double_accounts": analysis.double_accounts,
    "degrees_of_separation": analysis.degrees_of_separation,
    "restore_snapshot": recovery.restore_snapshot,
    "member_history": recovery.member_history,
    "stream_confirmations": streaming.stream_confirmations,
    "stream_signups": streaming.stream_signups,
    "stream_touches": streaming.stream_touches,
    "stream_monthly_stats": streaming.stream_monthly_stats,
    "stream_digest": streaming.stream_digest,
}
