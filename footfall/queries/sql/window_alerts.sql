-- uses: window_figures
SELECT window_start, alert, cart_adds, purchases, failed_payments, conversion_pct
FROM (
  SELECT *, 'low_conversion' AS alert FROM window_figures
  WHERE conversion_pct < 20 AND cart_adds > 0
  UNION ALL
  SELECT *, 'payment_failures' FROM window_figures
  WHERE failed_payments > 0 AND 10 * failed_payments >= 3 * purchases)
