"""Sales and inventory fact tables, their loaders, and the star schema joins to dimensions."""
