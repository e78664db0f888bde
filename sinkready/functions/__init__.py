"""Column expressions for serializing values to text and parsing them back."""
