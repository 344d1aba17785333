"""Reading landed feeds and reading/writing warehouse tables."""
