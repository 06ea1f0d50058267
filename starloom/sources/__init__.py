"""Reading raw tables, writing warehouse tables, and naming them in the catalog."""
