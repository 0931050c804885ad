"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from georisk.plans import (feedback, grid, history, ingest, journeys, model, pings, profile, requests, service, spatial,
                           streams)

JOBS = {
    # incidents and profile
    "load_incidents": ingest.load_incidents,
    "clean_incidents": ingest.clean_incidents,
    "risk_labels": profile.risk_labels,
    "time_features": profile.time_features,
    "date_features": profile.date_features,
    "severity_distribution": profile.severity_distribution,
    "hourly_distribution": profile.hourly_distribution,
    "label_distribution": profile.label_distribution,
    "top_crime_types": profile.top_crime_types,
    "top_police_stations": profile.top_police_stations,
    "incident_profile": profile.incident_profile,
    "daily_pattern": profile.daily_pattern,
    "monthly_pattern": profile.monthly_pattern,
    "station_risk_summary": profile.station_risk_summary,
    "station_hotspots": profile.station_hotspots,
    "hourly_zone_pattern": profile.hourly_zone_pattern,
    "crime_type_mix_per_zone": profile.crime_type_mix_per_zone,
    # grid
    "risk_grid_build": grid.risk_grid_build,
    "risk_grid_five_tier": grid.risk_grid_five_tier,
    "risk_grid_compat": grid.risk_grid_compat,
    "assign_cells": grid.assign_cells,
    "cell_stats": grid.cell_stats,
    "cell_risk_scores": grid.cell_risk_scores,
    "cell_type_counts": grid.cell_type_counts,
    "grid_summary": grid.grid_summary,
    "grid_statistics": grid.grid_statistics,
    "zone_coordinates": grid.zone_coordinates,
    "grid_map_layer": grid.grid_map_layer,
    "export_grid": grid.export_grid,
    "cell_count_quantiles_approx": grid.cell_count_quantiles_approx,
    # lookups and journeys
    "locate_points": spatial.locate_points,
    "locate_points_compat": spatial.locate_points_compat,
    "nearby_cells": spatial.nearby_cells,
    "nearby_summary": spatial.nearby_summary,
    "nearby_ranked": spatial.nearby_ranked,
    "area_risk_lookup": spatial.area_risk_lookup,
    "journey_points": journeys.journey_points,
    "journey_alerts": journeys.journey_alerts,
    "journey_summary": journeys.journey_summary,
    "journey_tracking": journeys.journey_tracking,
    # model
    "encode_categories": model.encode_categories,
    "feature_matrix": model.feature_matrix,
    "stratified_split": model.stratified_split,
    "train_risk_model": model.train_risk_model,
    "train_forest": model.train_forest,
    "predict_risk": model.predict_risk,
    "cross_validate": model.cross_validate,
    "confusion_matrix": model.confusion_matrix,
    "classification_report": model.classification_report,
    "export_evaluation": model.export_evaluation,
    "model_roundtrip": model.model_roundtrip,
    # requests
    "validate_requests": requests.validate_requests,
    "flatten_requests": requests.flatten_requests,
    "requests_to_incidents": requests.requests_to_incidents,
    "batch_scoring": requests.batch_scoring,
    # pings
    "fuse_risk": pings.fuse_risk,
    "risk_notifications": pings.risk_notifications,
    "movement_filter": pings.movement_filter,
    "live_assessment": pings.live_assessment,
    "user_risk_exposure": pings.user_risk_exposure,
    "cell_ping_traffic": pings.cell_ping_traffic,
    "distinct_users_per_cell_approx": pings.distinct_users_per_cell_approx,
    "daily_ping_risk": pings.daily_ping_risk,
    # feedback
    "ingest_feedback": feedback.ingest_feedback,
    "pending_feedback": feedback.pending_feedback,
    "feedback_hints": feedback.feedback_hints,
    "feedback_to_incidents": feedback.feedback_to_incidents,
    "augment_incidents": feedback.augment_incidents,
    "mark_processed": feedback.mark_processed,
    "feedback_blind_spots": feedback.feedback_blind_spots,
    # saved grid and model, history, alerts
    "refresh_risk_service": service.refresh_risk_service,
    "grid_backtest": history.grid_backtest,
    "monthly_cell_scores": history.monthly_cell_scores,
    "safer_journeys": journeys.safer_journeys,
    "phone_alerts": pings.phone_alerts,
    "user_notification_load": pings.user_notification_load,
    # streams, run until the current files are processed
    "live_assessment_stream": streams.live_assessment_stream,
    "notification_stream": streams.notification_stream,
    "movement_filter_stream": streams.movement_filter_stream,
    "feedback_retrain": streams.feedback_retrain,
    "grid_stream_refresh": streams.grid_stream_refresh,
    "journey_tracking_stream": streams.journey_tracking_stream,
    "batch_scoring_stream": streams.batch_scoring_stream,
}
