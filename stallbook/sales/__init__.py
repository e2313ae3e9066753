"""Sales reports that run on the stored mart or directly on the exports."""
