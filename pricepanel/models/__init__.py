"""Statistical models fitted on the panel, either across all assets or per asset."""
