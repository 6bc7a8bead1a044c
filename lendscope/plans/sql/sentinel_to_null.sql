-- Previous applications with XNA/XAP strings and the 365243 no-date value as null.
SELECT SK_ID_PREV, SK_ID_CURR,
  CASE WHEN NAME_CONTRACT_TYPE IN ('XNA', 'XAP') THEN NULL ELSE NAME_CONTRACT_TYPE END AS NAME_CONTRACT_TYPE,
  AMT_ANNUITY, AMT_APPLICATION, AMT_CREDIT, AMT_DOWN_PAYMENT, AMT_GOODS_PRICE,
  CASE WHEN WEEKDAY_APPR_PROCESS_START IN ('XNA', 'XAP') THEN NULL ELSE WEEKDAY_APPR_PROCESS_START END AS WEEKDAY_APPR_PROCESS_START,
  HOUR_APPR_PROCESS_START,
  CASE WHEN FLAG_LAST_APPL_PER_CONTRACT IN ('XNA', 'XAP') THEN NULL ELSE FLAG_LAST_APPL_PER_CONTRACT END AS FLAG_LAST_APPL_PER_CONTRACT,
  CASE WHEN NAME_CASH_LOAN_PURPOSE IN ('XNA', 'XAP') THEN NULL ELSE NAME_CASH_LOAN_PURPOSE END AS NAME_CASH_LOAN_PURPOSE,
  CASE WHEN NAME_CONTRACT_STATUS IN ('XNA', 'XAP') THEN NULL ELSE NAME_CONTRACT_STATUS END AS NAME_CONTRACT_STATUS,
  DAYS_DECISION,
  CASE WHEN NAME_PAYMENT_TYPE IN ('XNA', 'XAP') THEN NULL ELSE NAME_PAYMENT_TYPE END AS NAME_PAYMENT_TYPE,
  CASE WHEN CODE_REJECT_REASON IN ('XNA', 'XAP') THEN NULL ELSE CODE_REJECT_REASON END AS CODE_REJECT_REASON,
  CASE WHEN NAME_TYPE_SUITE IN ('XNA', 'XAP') THEN NULL ELSE NAME_TYPE_SUITE END AS NAME_TYPE_SUITE,
  CASE WHEN NAME_CLIENT_TYPE IN ('XNA', 'XAP') THEN NULL ELSE NAME_CLIENT_TYPE END AS NAME_CLIENT_TYPE,
  CASE WHEN NAME_PRODUCT_TYPE IN ('XNA', 'XAP') THEN NULL ELSE NAME_PRODUCT_TYPE END AS NAME_PRODUCT_TYPE,
  CASE WHEN CHANNEL_TYPE IN ('XNA', 'XAP') THEN NULL ELSE CHANNEL_TYPE END AS CHANNEL_TYPE,
  SELLERPLACE_AREA,
  CASE WHEN NAME_YIELD_GROUP IN ('XNA', 'XAP') THEN NULL ELSE NAME_YIELD_GROUP END AS NAME_YIELD_GROUP,
  CNT_PAYMENT,
  CASE WHEN DAYS_FIRST_DRAWING = 365243 THEN NULL ELSE DAYS_FIRST_DRAWING END AS DAYS_FIRST_DRAWING,
  CASE WHEN DAYS_FIRST_DUE = 365243 THEN NULL ELSE DAYS_FIRST_DUE END AS DAYS_FIRST_DUE,
  CASE WHEN DAYS_LAST_DUE_1ST_VERSION = 365243 THEN NULL ELSE DAYS_LAST_DUE_1ST_VERSION END AS DAYS_LAST_DUE_1ST_VERSION,
  CASE WHEN DAYS_LAST_DUE = 365243 THEN NULL ELSE DAYS_LAST_DUE END AS DAYS_LAST_DUE,
  CASE WHEN DAYS_TERMINATION = 365243 THEN NULL ELSE DAYS_TERMINATION END AS DAYS_TERMINATION,
  NFLAG_INSURED_ON_APPROVAL
FROM previous_application
