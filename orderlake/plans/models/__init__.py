"""Graph analytics and machine learning models over the order history."""
