"""Models trained on the order history.

Predictive models hold out the most recent days for evaluation. The metrics are stored in the warehouse as a
one-row ``report_<model>`` table. ``predict_cancellation_risk``, ``forecast_category_demand`` and
``product_recommendations`` with ``held_out_days=0`` use the same models to predict future outcomes.
"""
