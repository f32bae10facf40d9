"""The star schema: its model, loaders, checks, reports and exports."""
