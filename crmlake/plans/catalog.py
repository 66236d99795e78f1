"""Every runnable job by name, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from crmlake.plans import changes, dashboards, entities, feeds, reports, sales, storage, streams, updates, upkeep

JOBS = {
    "executive_summary": reports.executive_summary_job,
    "interaction_type_breakdown": reports.interaction_type_breakdown_job,
    "weekly_trends_dashboard": reports.weekly_trends_dashboard_job,
    "daily_trends_30d": reports.daily_trends_30d_job,
    "hourly_patterns": reports.hourly_patterns_job,
    "day_of_week_analysis": reports.day_of_week_analysis_job,
    "user_segmentation": reports.user_segmentation_job,
    "top_users": reports.top_users_job,
    "status_distribution": reports.status_distribution_job,
    "post_performance": reports.post_performance_job,
    "monthly_trends": reports.monthly_trends_job,
    "retention_analysis": reports.retention_analysis_job,
    "recent_activity_7d": reports.recent_activity_7d_job,
    "engagement_velocity": reports.engagement_velocity_job,
    "inactive_users": reports.inactive_users_job,
    "contacts_by_account_type": reports.contacts_by_account_type_job,
    "address_recency": reports.address_recency_job,
    "email_verification_recency": reports.email_verification_recency_job,
    "phone_enrichment_recency": reports.phone_enrichment_recency_job,
    "classification_recency": reports.classification_recency_job,
    "address_weekly_pivot": reports.address_weekly_pivot_job,
    "address_calendar_pivot": reports.address_calendar_pivot_job,
    "email_verification_weekly_pivot": reports.email_verification_weekly_pivot_job,
    "classification_weekly_pivot": reports.classification_weekly_pivot_job,
    "phone_enrichment_weekly_pivot": reports.phone_enrichment_weekly_pivot_job,
    "interaction_weekly_pivot": reports.interaction_weekly_pivot_job,
    "weekly_enrichment_report": reports.weekly_enrichment_report_job,
    "accounts_by_id": entities.accounts_by_id_job,
    "contacts_by_id": entities.contacts_by_id_job,
    "account_phones_by_domain": entities.account_phones_by_domain_job,
    "contact_phones_by_email": entities.contact_phones_by_email_job,
    "account_profiles_by_domain": entities.account_profiles_by_domain_job,
    "contact_profiles_by_email": entities.contact_profiles_by_email_job,
    "account_engagement": entities.account_engagement_job,
    "enrichment_status": entities.enrichment_status_job,
    "parse_inbound_feed": feeds.parse_inbound_feed_job,
    "normalize_account_websites": feeds.normalize_account_websites_job,
    "clean_account_feed": feeds.clean_account_feed_job,
    "clean_contact_feed": feeds.clean_contact_feed_job,
    "validate_entity_feed": feeds.validate_entity_feed_job,
    "classify_delivery_logs": feeds.classify_delivery_logs_job,
    "date_delivery_logs": feeds.date_delivery_logs_job,
    "normalize_click_events": feeds.normalize_click_events_job,
    "load_crm_tables": storage.load_crm_tables_job,
    "write_crm_tables": storage.write_crm_tables_job,
    "export_json_records": storage.export_json_records_job,
    "assign_entity_ids": changes.assign_entity_ids_job,
    "build_entity_headers": changes.build_entity_headers_job,
    "insert_accounts": changes.insert_accounts_job,
    "insert_contacts": changes.insert_contacts_job,
    "patch_accounts": changes.patch_accounts_job,
    "patch_contacts": changes.patch_contacts_job,
    "apply_email_status": changes.apply_email_status_job,
    "email_status_audit": changes.email_status_audit_job,
    "activate_contacts": changes.activate_contacts_job,
    "activate_accounts": changes.activate_accounts_job,
    "deactivate_contacts": changes.deactivate_contacts_job,
    "deactivate_accounts": changes.deactivate_accounts_job,
    "apply_customer_status": changes.apply_customer_status_job,
    "ingest_form_submissions": changes.ingest_form_submissions_job,
    "ingest_click_events": changes.ingest_click_events_job,
    "update_crm_tables": updates.update_crm_tables_job,
    "campaign_performance": changes.campaign_performance_job,
    "users_by_name": entities.users_by_name_job,
    "refresh_contact_documents": changes.refresh_contact_documents_job,
    "account_groups": sales.account_groups_job,
    "new_leads": sales.new_leads_job,
    "purchase_attribution": sales.purchase_attribution_job,
    "lead_scores": sales.lead_scores_job,
    "merge_duplicate_entities": upkeep.merge_duplicate_entities_job,
    "rebuild_contact_documents": upkeep.rebuild_contact_documents_job,
    "stream_click_events": streams.stream_click_events_job,
    "stream_form_submissions": streams.stream_form_submissions_job,
    "stream_email_status": streams.stream_email_status_job,
    "stream_customer_status": streams.stream_customer_status_job,
    "refresh_interaction_dashboard": dashboards.refresh_interaction_dashboard_job,
    "read_interaction_dashboard": dashboards.read_interaction_dashboard_job,
    "refresh_classification_dashboard": dashboards.refresh_classification_dashboard_job,
    "read_classification_dashboard": dashboards.read_classification_dashboard_job,
}
