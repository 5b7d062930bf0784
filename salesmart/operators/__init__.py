"""Generic DataFrame transformations with no sales or inventory business logic."""
