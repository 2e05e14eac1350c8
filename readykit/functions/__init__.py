"""Column classification, NaN handling and closed-form statistics used by every operator."""
