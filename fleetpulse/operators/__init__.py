"""DataFrame-to-DataFrame operators over telemetry, journeys and alerts."""
