"""Where rows come from and where they go: landed drops, CSV files, stored tables."""
